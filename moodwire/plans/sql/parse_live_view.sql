SELECT partition_no, log_offset, created_at, id, text
FROM ${parsed_records}
WHERE id IS NOT NULL AND text IS NOT NULL
