WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY src) AS fraction FROM ${repost_links}
), accounts AS MATERIALIZED (
    SELECT user_id, count(*) OVER () AS n
    FROM (SELECT src AS user_id FROM links UNION SELECT dst FROM links)
), ranks AS (
    SELECT 0 AS step, user_id, n, 1 / n AS influence FROM accounts
    UNION ALL
    SELECT step + 1, user_id, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(src IS NULL, influence, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (SELECT DISTINCT src FROM links) ON src = user_id
    LEFT JOIN (
        SELECT dst, sum(influence * fraction) AS inflow
        FROM ranks JOIN links ON src = user_id
        GROUP BY dst
    ) ON dst = user_id
    WHERE step < 20
)
SELECT user_id, CAST(coalesce(sum(weight), 0) AS BIGINT) AS reposts_received, influence
FROM ranks LEFT JOIN links ON dst = user_id
WHERE step = 20
GROUP BY user_id, influence
