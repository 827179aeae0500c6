WITH parsed AS ${tracked_feed}
SELECT key_word, sentiment, count(*) AS count FROM ${live_flow} GROUP BY ALL
