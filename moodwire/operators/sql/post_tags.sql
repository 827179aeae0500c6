-- A "#" starts a tag unless it follows a word character, so each run is taken with its "#"s.
WITH runs AS (
    SELECT post_id, unnest(regexp_extract_all(lower(cleaned), '[\p{L}\p{N}_#]+')) AS run
    FROM ${distinct_posts}
)
SELECT DISTINCT post_id, unnest(regexp_extract_all(run, '(?:^|#)#([\p{L}\p{N}_]+)', 1)) AS tag
FROM runs
