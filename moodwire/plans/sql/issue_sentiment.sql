WITH touched AS (
    WITH texts AS (SELECT text FROM posts)
    SELECT DISTINCT text, label FROM ${mentioned_rules}
)
SELECT label, key_word, count(*) AS posts,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive,
       (positive - negative) / count(*) AS net
FROM ${classified_posts} JOIN touched USING (text)
GROUP BY label, key_word
