SELECT 1 AS line_no, '==========Report==========' AS line
UNION ALL
SELECT line_no,
       format('There are {} tweets about {}, {} are negative, {} are positive', count(sentiment),
              key_word, count(*) FILTER (sentiment < 2), count(*) FILTER (sentiment > 2))
FROM (VALUES (2, 'Corv'), (3, 'Nuvel')) AS names(line_no, key_word)
LEFT JOIN ${classified_posts} USING (key_word)
GROUP BY line_no, key_word
