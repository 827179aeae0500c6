SELECT partition_no, log_offset, body IS NOT NULL AS well_formed, created_at, id, text
FROM ${parsed_records}
