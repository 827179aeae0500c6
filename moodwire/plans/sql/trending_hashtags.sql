WITH days AS (
    SELECT CAST(created_at AS DATE) AS day, tag, count(*) AS posts
    FROM ${post_tags} JOIN ${distinct_posts} USING (post_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT day, tag, posts, coalesce(earlier, 0) AS previous, (posts + 5) / (previous + 5) AS growth
    FROM days LEFT JOIN (SELECT day + 1 AS day, tag, posts AS earlier FROM days) USING (day, tag)
)
SELECT day,
       CAST(row_number() OVER (PARTITION BY day ORDER BY growth DESC, posts DESC, tag) AS INTEGER)
           AS rank,
       tag, posts, previous, growth
FROM compared
WHERE posts > previous
QUALIFY rank <= 10
