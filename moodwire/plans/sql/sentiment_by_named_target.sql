WITH naming AS (
    SELECT *, regexp_extract_all(lower(sentence), '[\p{L}\p{N}_]+') AS words,
           unnest(['Corv', 'Nuvel']) AS target
    FROM ${sentence_sentiment}
)
SELECT target, sentiment, count(*) AS sentences,
       count(*) FILTER (list_has_all(words, ['corv', 'nuvel'])) AS shared,
       count(*) FILTER (NOT deciding) AS not_deciding, count(DISTINCT post_id) AS posts
FROM naming
WHERE list_contains(words, lower(target))
GROUP BY ALL
