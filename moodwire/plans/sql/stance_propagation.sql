WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([src, dst]) AS account, unnest([dst, src]) AS neighbour, weight
    FROM ${repost_links}
), leads AS MATERIALIZED (
    SELECT user_id, sum(sign(sentiment - 2) * if(key_word = 'Corv', 1, -1)) AS lead
    FROM ${classified_posts}
    WHERE repost_of_id IS NULL
    GROUP BY user_id
), leanings AS (
    SELECT DISTINCT 0 AS step, account, coalesce(abs(lead) >= 2, false) AS anchored,
           CAST(CASE WHEN lead >= 2 THEN 1 WHEN lead <= -2 THEN 0 ELSE 0.5 END AS DOUBLE) AS leaning
    FROM links LEFT JOIN leads ON user_id = account
    UNION ALL
    SELECT own.step + 1, own.account, own.anchored,
           if(own.anchored, own.leaning, sum(weight * other.leaning) / sum(weight))
    FROM leanings AS own
    JOIN links ON links.account = own.account
    JOIN leanings AS other ON other.account = neighbour
    WHERE own.step < 10
    GROUP BY own.step, own.account, own.anchored, own.leaning
)
SELECT account AS user_id, anchored, leaning FROM leanings WHERE step = 10
