SELECT 1 AS line_no, '==========Report==========' AS line
UNION ALL
SELECT if(key_word = 'Corv', 2, 3),
       format('There are {} tweets about {}, {} are negative, {} are positive',
              total, key_word, s0 + s1, s3 + s4)
FROM ${sentiment_histogram}
