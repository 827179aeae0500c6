WITH links AS (
    SELECT DISTINCT post_id, user_id, key_word, sentiment,
           unnest(regexp_extract_all(lower(text), 'https?://([a-z0-9-]+(?:\.[a-z0-9-]+)*)', 1))
               AS host
    FROM ${classified_posts}
)
SELECT host, key_word, count(*) AS posts, count(DISTINCT user_id) AS authors,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive
FROM links
GROUP BY ALL
