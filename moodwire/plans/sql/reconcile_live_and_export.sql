WITH groups AS (
    SELECT key_word, unnest([0, 1, 2, 3, 4]) AS sentiment
    FROM (VALUES ('Corv'), ('Nuvel')) AS names(key_word)
), live AS (
    SELECT key_word, sentiment, count(*) AS records, count(*) FILTER (delivery = 1) AS firsts
    FROM ${live_records}
    GROUP BY ALL
), exported AS (
    SELECT key_word, sentiment, count(*) AS lines FROM ${detail_export} GROUP BY ALL
)
SELECT key_word, sentiment, coalesce(records, 0) AS live_count,
       coalesce(firsts, 0) AS live_distinct, coalesce(lines, 0) AS export_count,
       live_count - live_distinct AS repeats, live_distinct - export_count AS other_gap
FROM groups
LEFT JOIN live USING (key_word, sentiment)
LEFT JOIN exported USING (key_word, sentiment)
