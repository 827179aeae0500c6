WITH levels AS (
    SELECT key_word, sentiment, place, unnest(['region', 'country', 'all']) AS level
    FROM ${classified_posts}
)
SELECT key_word, level, if(level <> 'all', place.country, NULL) AS country,
       if(level = 'region', place.region, NULL) AS region, count(*) AS posts,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive
FROM levels
GROUP BY ALL
