WITH kinds AS (
    SELECT CAST(appended_at AS DATE) AS day,
           CASE WHEN regexp_full_match(coalesce(message, ''), '[ \t\r\n]*') THEN 'blank'
                WHEN body IS NULL THEN 'malformed'
                WHEN text IS NOT NULL AND id IS NOT NULL AND id_str IS NOT NULL THEN 'post'
                WHEN text IS NOT NULL AND id IS NOT NULL THEN 'live_only'
                WHEN text IS NOT NULL AND id_str IS NOT NULL THEN 'detail_only'
                WHEN json_type(body, '$.delete') = 'OBJECT' THEN 'delete_notice'
                WHEN json_type(body, '$.limit') = 'OBJECT' THEN 'limit_notice'
                ELSE 'incomplete' END AS kind
    FROM ${parsed_records}
)
SELECT day, kind, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM kinds
GROUP BY day, kind
