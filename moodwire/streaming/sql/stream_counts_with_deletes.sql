SELECT key_word, sentiment, count(*) FILTER (NOT withdrawn) AS count,
       count(*) FILTER (withdrawn) AS deleted
FROM ${first_posts}
GROUP BY ALL
