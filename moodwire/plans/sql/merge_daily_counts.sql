WITH dated AS (
    SELECT *, CAST(coalesce(created_at, received_at) AS DATE) AS day FROM ${classified_posts}
)
SELECT day, key_word, sentiment, count(*) AS count,
       count(*) FILTER (CAST(received_at AS DATE) > day) AS late
FROM dated
GROUP BY ALL
