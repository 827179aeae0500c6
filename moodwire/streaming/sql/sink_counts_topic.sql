SELECT CAST(NULL AS VARCHAR) AS msg_key, value FROM ${format_count_message}
