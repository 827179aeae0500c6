SELECT date_trunc('hour', created_at) AS hour_start, key_word, sentiment,
       count(*) FILTER (received_at <= created_at + INTERVAL 1 HOUR) AS count,
       count(*) FILTER (received_at > created_at + INTERVAL 1 HOUR) AS late
FROM ${classified_posts}
WHERE created_at IS NOT NULL
GROUP BY ALL
