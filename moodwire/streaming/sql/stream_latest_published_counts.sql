SELECT run_id, key_word, sentiment, max(total) AS count,
       first(appended_at ORDER BY total DESC, appended_at) AS reached_at
FROM ${valid_count_messages}
GROUP BY ALL
