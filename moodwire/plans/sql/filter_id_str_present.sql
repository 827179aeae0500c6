SELECT partition_no, log_offset, id_str FROM ${parsed_records} WHERE id_str IS NOT NULL
