WITH raw AS (
    SELECT appended_at, partition_no, log_offset, decode(value) AS message FROM topic_records
)
SELECT * FROM ${parsed_messages}
