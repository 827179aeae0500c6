-- The enclosing query's "raw" rows with the fields of their "message".
WITH objects AS (
    SELECT *, CASE WHEN json_valid(message) AND regexp_matches(message, '\A\s*\{')
                   THEN message END AS body
    FROM raw
), fields AS (
    SELECT *,
           list_transform(
               ['$.id', '$.user.id', '$.retweeted_status.id', '$.reply_count',
                '$.delete.status.id', '$.limit.track'],
               lambda path: CASE WHEN json_type(body, path) IN ('BIGINT', 'UBIGINT')
                                 THEN TRY_CAST(json_extract_string(body, path) AS BIGINT) END
           ) AS longs,
           list_transform(
               json_extract_string(body, ['$.favorite_count', '$.retweet_count']),
               lambda n: CASE WHEN regexp_full_match(n, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                              THEN TRY_CAST(trunc(TRY_CAST(n AS DOUBLE)) AS INTEGER) END
           ) AS counts
    FROM objects
)
SELECT * EXCLUDE (longs, counts),
       CASE WHEN json_type(body, '$.created_at') = 'VARCHAR'
            THEN json_extract_string(body, '$.created_at') END AS created_at,
       CASE WHEN json_type(body, '$.id_str') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(body, '$.id_str') END AS id_str,
       CASE WHEN json_type(body, '$.text') = 'VARCHAR'
            THEN json_extract_string(body, '$.text') END AS text,
       longs[1] AS id, longs[2] AS user_id, longs[3] AS repost_of_id, longs[4] AS reply_count,
       longs[5] AS deleted_id, longs[6] AS track,
       counts[1] AS favorite_count, counts[2] AS retweet_count
FROM fields
