SELECT user_id, count(*) FILTER (key_word = 'Corv') AS corv_posts,
       count(*) FILTER (key_word = 'Nuvel') AS nuvel_posts,
       CAST(sum(if(key_word = 'Corv', sign(sentiment - 2), 0)) AS BIGINT) AS corv_net,
       CAST(sum(if(key_word = 'Nuvel', sign(sentiment - 2), 0)) AS BIGINT) AS nuvel_net,
       CASE sign(corv_net - nuvel_net) WHEN 1 THEN 'Corv' WHEN -1 THEN 'Nuvel' ELSE 'Undecided' END
           AS stance
FROM ${classified_posts}
WHERE user_id IS NOT NULL
GROUP BY user_id
