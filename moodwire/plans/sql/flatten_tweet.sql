SELECT created_at, id, text FROM ${parsed_records} WHERE body IS NOT NULL
