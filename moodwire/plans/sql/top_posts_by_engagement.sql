WITH originals AS (
    SELECT *, CAST(greatest(favorite_count, 0) AS BIGINT) + greatest(retweet_count, 0) AS engagement
    FROM ${classified_posts}
    WHERE repost_of_id IS NULL
)
SELECT key_word, sentiment,
       CAST(row_number() OVER (PARTITION BY key_word, sentiment ORDER BY engagement DESC, post_id)
            AS INTEGER) AS rank,
       post_id, engagement, text
FROM originals
QUALIFY rank <= 10
