SELECT *, (positive - negative) / posts AS net,
       CAST(sum(posts) OVER last_day AS BIGINT) AS posts_24h,
       sum(positive - negative) OVER last_day / sum(posts) OVER last_day AS net_24h
FROM ${hourly_polarity}
WINDOW last_day AS (PARTITION BY key_word ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
