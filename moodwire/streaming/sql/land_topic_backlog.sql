SELECT partition_no, count(*) AS records, min(log_offset) AS first_offset,
       max(log_offset) + 1 AS next_offset, count(*) FILTER (value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM topic_records
GROUP BY partition_no
