SELECT CAST(appended_at AS DATE) AS day, key_word, sentiment, count(*) AS count
FROM ${live_records}
GROUP BY ALL
