WITH neighbours AS (
    SELECT *, lag(log_offset) OVER (PARTITION BY partition_no ORDER BY log_offset) AS previous
    FROM topic_records
)
SELECT partition_no, previous + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - previous - 1 AS missing, appended_at AS resumed_at
FROM neighbours
WHERE log_offset - previous > 1
