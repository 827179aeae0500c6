SELECT id_str, partition_no, log_offset
FROM ${parsed_records}
WHERE id_str IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY appended_at, partition_no, log_offset) = 1
