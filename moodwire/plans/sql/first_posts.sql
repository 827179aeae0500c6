-- The first delivery of each id, and whether any notice deletes it.
SELECT id, key_word, sentiment,
       id IN (SELECT deleted_id FROM ${parsed_records} WHERE deleted_id IS NOT NULL) AS withdrawn
FROM ${live_records}
WHERE delivery = 1
