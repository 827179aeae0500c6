WITH lines AS ${checked_export_lines}, files AS (
    SELECT DISTINCT file_id, unnest(['Corv', 'Nuvel']) AS key_word FROM export_lines
), refused AS (
    SELECT file_id, min(line_no) AS first_bad_line FROM lines WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT file_id, key_word, first_bad_line,
       if(first_bad_line IS NULL, count(sentiment), NULL) AS total,
       if(first_bad_line IS NULL, count(*) FILTER (sentiment < 2), NULL) AS negative,
       if(first_bad_line IS NULL, count(*) FILTER (sentiment > 2), NULL) AS positive
FROM files LEFT JOIN refused USING (file_id) LEFT JOIN lines USING (file_id, key_word)
GROUP BY file_id, key_word, first_bad_line
