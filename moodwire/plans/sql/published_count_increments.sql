WITH levels AS (
    SELECT DISTINCT run_id, key_word, sentiment, date_trunc('hour', appended_at) AS hour_start,
           max(total) OVER (PARTITION BY run_id, key_word, sentiment ORDER BY hour_start) AS total
    FROM ${valid_count_messages}
)
SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY run_id, key_word, sentiment
                                         ORDER BY hour_start) AS added
FROM levels
QUALIFY added > 0
