SELECT post_id, key_word, sentiment, min(seen_at) AS flagged_at,
       max(reading.favorite_count) AS likes
FROM ${classified_posts} JOIN engagement_updates AS reading USING (post_id)
WHERE reading.favorite_count >= 100 AND seen_at BETWEEN created_at AND created_at + INTERVAL 6 HOURS
GROUP BY ALL
