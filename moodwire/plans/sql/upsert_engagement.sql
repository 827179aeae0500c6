WITH readings AS (
    SELECT post_id, max(seen_at) AS last_seen_at,
           first(favorite_count ORDER BY seen_at DESC, favorite_count DESC)
               FILTER (favorite_count IS NOT NULL) AS last_likes,
           first(retweet_count ORDER BY seen_at DESC, retweet_count DESC)
               FILTER (retweet_count IS NOT NULL) AS last_rts
    FROM engagement_updates
    GROUP BY post_id
)
SELECT post_id, coalesce(last_likes, favorite_count) AS likes,
       coalesce(last_rts, retweet_count) AS rts, last_seen_at, received_at IS NOT NULL AS archived
FROM ${distinct_posts} FULL JOIN readings USING (post_id)
