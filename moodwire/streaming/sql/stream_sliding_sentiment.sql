WITH windows AS (
    SELECT key_word, sentiment,
           time_bucket(INTERVAL 15 MINUTES, appended_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM ${live_records}
)
SELECT window_start, key_word, count(*) AS posts,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive,
       (positive - negative) / count(*) AS net
FROM windows
GROUP BY window_start, key_word
