WITH wordings AS (
    SELECT post_id, string_agg(token, ' ' ORDER BY pos) AS wording
    FROM ${tokenize_posts}
    GROUP BY post_id
    HAVING count(*) >= 10
)
SELECT wording, post_id, user_id, received_at
FROM wordings JOIN ${distinct_posts} USING (post_id)
WHERE user_id IS NOT NULL AND repost_of_id IS NULL
QUALIFY count(DISTINCT user_id) OVER (PARTITION BY wording) >= 3
