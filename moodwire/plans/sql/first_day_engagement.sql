WITH measured AS (
    SELECT key_word, sentiment,
           first(reading.favorite_count ORDER BY seen_at DESC, reading.favorite_count DESC) AS likes
    FROM ${classified_posts} AS post
    LEFT JOIN engagement_updates AS reading
        ON reading.post_id = post.post_id AND reading.favorite_count IS NOT NULL
        AND seen_at BETWEEN created_at AND created_at + INTERVAL 24 HOURS
    WHERE repost_of_id IS NULL AND created_at IS NOT NULL
    GROUP BY post.post_id, key_word, sentiment
)
SELECT key_word, sentiment, count(*) AS posts, count(likes) AS measured,
       avg(likes) AS mean_likes, median(CAST(likes AS DOUBLE)) AS median_likes
FROM measured
GROUP BY ALL
