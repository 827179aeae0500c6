WITH named AS (
    SELECT key_word, sentiment, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words,
           CASE WHEN list_has_all(words, ['corv', 'nuvel']) THEN 'both'
                WHEN list_contains(words, 'corv') THEN 'corv_only'
                WHEN list_contains(words, 'nuvel') THEN 'nuvel_only' ELSE 'neither' END AS mention
    FROM ${classified_posts}
)
SELECT key_word, mention, count(*) AS posts,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive,
       count(*) / sum(count(*)) OVER (PARTITION BY key_word) AS share
FROM named
GROUP BY key_word, mention
