SELECT partition_no, log_offset, id FROM ${parsed_records} WHERE id IS NOT NULL
