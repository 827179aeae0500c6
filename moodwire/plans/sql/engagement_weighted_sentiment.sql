WITH sums AS (
    SELECT key_word, sentiment, count(*) AS posts,
           CAST(sum(greatest(likes, 0)) AS BIGINT) AS likes,
           CAST(sum(greatest(rts, 0)) AS BIGINT) AS rts
    FROM ${load_export_files}
    GROUP BY ALL
)
SELECT *, posts / sum(posts) OVER keyword AS post_share,
       (posts + likes + rts) / sum(posts + likes + rts) OVER keyword AS weighted_share
FROM sums
WINDOW keyword AS (PARTITION BY key_word)
