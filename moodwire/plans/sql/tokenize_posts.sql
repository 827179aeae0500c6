WITH tokenized AS (
    SELECT post_id, regexp_extract_all(lower(cleaned), '[\p{L}\p{N}]+(?:''\p{L}+)?') AS tokens
    FROM ${distinct_posts}
)
SELECT post_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token
FROM tokenized
