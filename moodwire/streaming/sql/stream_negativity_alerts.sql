WITH hours AS (
    SELECT key_word, date_trunc('hour', received_at) AS hour,
           count(*) FILTER (sentiment < 2) / count(*) AS share
    FROM ${classified_posts}
    GROUP BY 1, 2
    HAVING count(*) >= 5
), recoveries AS (
    SELECT *, min(hour) FILTER (share <= 0.5) OVER (PARTITION BY key_word ORDER BY hour DESC)
                  AS closed_hour
    FROM hours
)
SELECT key_word, min(hour) AS opened_hour, closed_hour, max(share) AS peak_share
FROM recoveries
WHERE share >= 0.6
GROUP BY key_word, closed_hour
