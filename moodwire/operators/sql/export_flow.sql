-- The enclosing query's "parsed" messages as export rows, numbered per string id.
WITH texts AS (
    SELECT *,
           text.regexp_replace('http[^\r\n]*?[^\s\x0B]+', '', 'g').replace('#', '')
               .regexp_replace('[\s\x0B]+', ' ', 'g').regexp_replace('[,"]', ' ', 'g') AS cleaned,
           row_number() OVER (PARTITION BY id_str ORDER BY appended_at, partition_no, log_offset)
               AS delivery
    FROM parsed
    WHERE id_str IS NOT NULL AND text IS NOT NULL
)
SELECT key_word, cleaned AS tweet, favorite_count AS likes, retweet_count AS rts, sentiment,
       delivery, id_str, appended_at, partition_no, log_offset
FROM ${classified_texts}
