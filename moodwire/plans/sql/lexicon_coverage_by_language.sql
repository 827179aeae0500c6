WITH classified AS ${classified_posts}, known AS (
    SELECT post_id, count(*) AS words
    FROM (SELECT post_id, unnest(tokens) AS word FROM classified) JOIN lexicon USING (word)
    GROUP BY post_id
)
SELECT coalesce(lower(lang), 'und') AS lang, count(*) AS posts,
       count(*) FILTER (sentence IS NULL) AS no_sentence,
       count(*) FILTER (sentiment = 2) AS neutral,
       count(*) FILTER (sentence IS NOT NULL AND words IS NULL) AS uncovered,
       CAST(coalesce(sum(len(tokens)), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(words), 0) AS BIGINT) AS known_tokens
FROM classified LEFT JOIN known USING (post_id)
GROUP BY 1
