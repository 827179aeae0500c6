WITH days AS (
    SELECT CAST(created_at AS DATE) AS day, key_word, count(*) AS posts
    FROM ${label_by_rules} JOIN ${distinct_posts} USING (post_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT day, key_word, posts, posts / sum(posts) OVER (PARTITION BY day) AS share,
       CAST(rank() OVER (PARTITION BY day ORDER BY posts DESC) AS INTEGER) AS rank,
       posts - coalesce(previous, 0) AS change
FROM days
LEFT JOIN (SELECT day + 1 AS day, key_word, posts AS previous FROM days) USING (day, key_word)
