SELECT user_id AS src, repost_of_user_id AS dst, count(DISTINCT post_id) AS weight
FROM posts
WHERE user_id <> repost_of_user_id
GROUP BY ALL
