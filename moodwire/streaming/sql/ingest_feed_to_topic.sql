SELECT CAST(NULL AS VARCHAR) AS msg_key, message AS value FROM ${tracked_feed}
