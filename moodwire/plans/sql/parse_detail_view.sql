SELECT * FROM ${extract_engagement} WHERE id_str IS NOT NULL AND text IS NOT NULL
