WITH split AS (
    SELECT *, string_split(line, ',') AS fields,
           list_transform(fields, lambda field:
               CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN TRY_CAST(field AS INTEGER) END
           ) AS numbers
    FROM export_lines
    WHERE line_no <> 1
)
SELECT file_id, line_no, if(lower(fields[1]) = 'corv', 'Corv', 'Nuvel') AS key_word,
       fields[2] AS tweet, numbers[3] AS likes, numbers[4] AS rts, numbers[5] AS sentiment,
       fields[1] AS label,
       CASE WHEN line IS NULL THEN 'null line' WHEN len(fields) < 5 THEN 'too few fields'
            WHEN coalesce(numbers[5], -1) NOT BETWEEN 0 AND 4 THEN 'invalid class' END AS reason
FROM split
