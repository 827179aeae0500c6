WITH hours AS (
    SELECT date_trunc('hour', appended_at) AS hour_start, key_word, sentiment, count(*) AS records
    FROM ${live_records}
    GROUP BY ALL
), totals AS (
    SELECT hour_start, key_word, sentiment,
           CAST(sum(records) OVER (PARTITION BY key_word, sentiment ORDER BY hour_start) AS BIGINT)
               AS total
    FROM hours
)
SELECT *, concat_ws(',', key_word, sentiment, total) AS value FROM totals
