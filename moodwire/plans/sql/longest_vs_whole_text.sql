WITH wholes AS (SELECT post_id, sum(score) AS whole FROM ${sentence_sentiment} GROUP BY post_id)
SELECT key_word, sentiment,
       CASE WHEN whole <= -4 THEN 0 WHEN whole <= -1 THEN 1 WHEN whole >= 4 THEN 4
            WHEN whole >= 1 THEN 3 ELSE 2 END AS whole_sentiment,
       count(*) AS posts, count(*) FILTER (whole IS NULL) AS no_sentence
FROM ${classified_posts} LEFT JOIN wholes USING (post_id)
GROUP BY ALL
