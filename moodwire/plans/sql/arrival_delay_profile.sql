WITH delays AS (
    SELECT CAST(received_at AS DATE) AS day,
           CAST(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000) AS BIGINT) AS delay
    FROM ${distinct_posts}
), days AS (
    SELECT day, count(*) AS posts, count(*) FILTER (delay IS NULL) AS undated,
           count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 3600000) AS over_an_hour,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS ascending
    FROM delays
    GROUP BY day
)
SELECT * EXCLUDE (ascending), ascending[(len(ascending) + 1) // 2] AS median_ms,
       ascending[(99 * len(ascending) + 99) // 100] AS p99_ms, ascending[-1] AS max_ms
FROM days
