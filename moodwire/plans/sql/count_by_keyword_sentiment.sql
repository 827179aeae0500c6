SELECT key_word, sentiment, count(*) AS count FROM ${live_records} GROUP BY ALL
