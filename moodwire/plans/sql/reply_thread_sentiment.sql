WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT post_id, reply_to_id, user_id, sentiment
    FROM ${distinct_posts} LEFT JOIN ${score_posts} USING (post_id)
), threads AS (
    SELECT post_id AS root_id, post_id, 0 AS steps
    FROM nodes
    WHERE reply_to_id IS NULL OR reply_to_id NOT IN (SELECT post_id FROM nodes)
    UNION ALL
    SELECT root_id, nodes.post_id, steps + 1
    FROM threads JOIN nodes ON nodes.reply_to_id = threads.post_id
)
SELECT root_id, count(*) AS posts, max(steps) AS depth, count(DISTINCT user_id) AS authors,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive,
       max(sentiment) FILTER (steps = 0) AS root_sentiment
FROM threads JOIN nodes USING (post_id)
GROUP BY root_id
HAVING count(*) >= 2
