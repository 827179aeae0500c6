WITH stretches AS (
    SELECT run_id, partition_no, min(next_offset) AS low, max(next_offset) AS high,
           max(saved_at) AS saved_at
    FROM saved_offsets
    WHERE next_offset IS NOT NULL AND run_id IN (SELECT run_id FROM run_messages)
    GROUP BY ALL
), runs AS (
    SELECT run_id, max(saved_at) AS saved_at FROM stretches GROUP BY ALL
), count_messages AS (
    SELECT * FROM run_messages JOIN runs USING (run_id) WHERE appended_at <= saved_at
), claims AS (
    SELECT run_id, key_word, sentiment, max(total) AS claimed FROM ${valid_count_messages}
    GROUP BY ALL
), recounts AS (
    SELECT run_id, key_word, sentiment, count(*) AS found
    FROM stretches JOIN ${live_records} USING (partition_no)
    WHERE log_offset >= low AND log_offset < high
    GROUP BY ALL
), wanted AS (
    SELECT run_id, key_word, unnest([0, 1, 2, 3, 4]) AS sentiment
    FROM (SELECT run_id, unnest(['Corv', 'Nuvel']) AS key_word FROM runs)
)
SELECT run_id, key_word, sentiment, coalesce(claimed, 0) AS published,
       coalesce(found, 0) AS recounted, published - recounted AS difference,
       ['lost', 'ok', 'overcounted'][sign(difference) + 2] AS status
FROM wanted NATURAL LEFT JOIN claims NATURAL LEFT JOIN recounts
