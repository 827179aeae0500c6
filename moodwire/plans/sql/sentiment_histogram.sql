WITH lines AS ${checked_export_lines}, accepted AS (
    SELECT * FROM lines WHERE file_id NOT IN (SELECT file_id FROM lines WHERE reason IS NOT NULL)
)
SELECT key_word, count(sentiment) AS total,
       count(*) FILTER (sentiment = 0) AS s0, count(*) FILTER (sentiment = 1) AS s1,
       count(*) FILTER (sentiment = 2) AS s2, count(*) FILTER (sentiment = 3) AS s3,
       count(*) FILTER (sentiment = 4) AS s4
FROM (VALUES ('Corv'), ('Nuvel')) AS names(key_word) LEFT JOIN accepted USING (key_word)
GROUP BY key_word
