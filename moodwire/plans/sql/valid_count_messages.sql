SELECT run_id, appended_at, split_part(value, ',', 1) AS key_word,
       TRY_CAST(split_part(value, ',', 2) AS INTEGER) AS sentiment,
       TRY_CAST(split_part(value, ',', 3) AS BIGINT) AS total
FROM count_messages
WHERE regexp_full_match(value, '[^,]+,[0-4],[0-9]{1,18}')
