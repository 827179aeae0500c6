-- The distinct texts of the enclosing query's "texts", with each rule that they mention.
WITH containing AS MATERIALIZED (
    SELECT text, rules.*
    FROM (SELECT DISTINCT text, lower(text) AS lowered FROM texts)
    JOIN ${rule_patterns} AS rules ON contains(lowered, term)
)
SELECT text, term, label
FROM containing
WHERE CASE WHEN regexp_full_match(term, '[\p{L}\p{N}_]+')
           THEN list_contains(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), term)
           ELSE regexp_matches(lower(text), pattern) END
