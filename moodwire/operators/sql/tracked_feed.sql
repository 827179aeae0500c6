-- The feed lines that ingest publishes, with their place in the topic.
SELECT *, received_at AS appended_at, 0 AS partition_no, line_id AS log_offset
FROM ${parsed_feed}
WHERE list_has_any(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), ['corv', 'nuvel'])
