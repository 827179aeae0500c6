SELECT partition_no, log_offset, decode(value) AS value FROM topic_records
