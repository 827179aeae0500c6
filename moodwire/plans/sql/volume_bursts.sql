WITH hot AS (
    SELECT *
    FROM ${hourly_polarity}
    QUALIFY posts >= 5
        AND hour_start >= min(hour_start) OVER (PARTITION BY key_word) + INTERVAL 24 HOURS
        AND posts * 8 >= sum(posts) OVER (PARTITION BY key_word ORDER BY hour_start
                                          RANGE INTERVAL 24 HOURS PRECEDING) - posts
), starts AS (
    SELECT key_word, hour_start AS start_hour
    FROM hot
    QUALIFY lag(hour_start) OVER (PARTITION BY key_word ORDER BY hour_start)
        IS DISTINCT FROM hour_start - INTERVAL 1 HOUR
)
SELECT hot.key_word, start_hour, CAST(count(*) AS INTEGER) AS hours,
       CAST(sum(posts) AS BIGINT) AS posts, CAST(sum(negative) AS BIGINT) AS negative,
       CAST(sum(positive) AS BIGINT) AS positive,
       first(hour_start ORDER BY hot.posts DESC, hour_start) AS peak_hour
FROM hot ASOF JOIN starts ON hot.key_word = starts.key_word AND hour_start >= start_hour
GROUP BY hot.key_word, start_hour
