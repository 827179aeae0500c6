WITH shares AS (
    SELECT repost_of_id AS original_id, user_id, created_at, followers_count
    FROM ${distinct_posts}
    WHERE repost_of_id IS NOT NULL
), audiences AS (
    SELECT original_id, user_id, greatest(max(followers_count), 0) AS followers
    FROM shares
    WHERE user_id IS NOT NULL
    GROUP BY original_id, user_id
), reaches AS (
    SELECT original_id, CAST(sum(followers) AS BIGINT) AS followers FROM audiences GROUP BY ALL
)
SELECT original_id, key_word, sentiment, count(*) AS reposts, count(DISTINCT user_id) AS reposters,
       coalesce(followers, 0) AS reach, min(created_at) AS first_at, max(created_at) AS last_at
FROM shares
LEFT JOIN reaches USING (original_id)
LEFT JOIN ${score_posts} ON post_id = original_id
GROUP BY ALL
