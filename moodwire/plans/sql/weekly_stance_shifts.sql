WITH stances AS (
    SELECT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start,
           CASE sign(sum(sign(sentiment - 2) * if(key_word = 'Corv', 1, -1)))
               WHEN 1 THEN 'Corv' WHEN -1 THEN 'Nuvel' ELSE 'Undecided' END AS stance
    FROM ${classified_posts}
    GROUP BY 1, 2
)
SELECT later.week_start, earlier.stance AS from_stance, later.stance AS to_stance,
       count(*) AS authors,
       count(*) / sum(count(*)) OVER (PARTITION BY later.week_start, earlier.stance) AS share
FROM stances AS earlier
JOIN stances AS later
    ON later.user_id = earlier.user_id AND later.week_start = earlier.week_start + 7
GROUP BY 1, 2, 3
