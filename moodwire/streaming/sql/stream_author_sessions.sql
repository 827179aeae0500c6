WITH gaps AS (
    SELECT user_id, received_at, sentiment,
           received_at - lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS gap
    FROM ${classified_posts}
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY user_id ORDER BY received_at) AS session
    FROM gaps
)
SELECT user_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS posts,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive
FROM numbered
GROUP BY user_id, session
