SELECT key_word, sentiment, count(*) AS count FROM ${live_records} WHERE delivery = 1 GROUP BY ALL
