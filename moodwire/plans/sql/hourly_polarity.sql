SELECT key_word, date_trunc('hour', created_at) AS hour_start, count(*) AS posts,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive
FROM ${classified_posts}
WHERE created_at IS NOT NULL
GROUP BY ALL
