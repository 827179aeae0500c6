-- Every sentence of the distinct cleaned texts in the enclosing query's "texts", scored.
WITH found AS (
    SELECT cleaned,
           regexp_extract_all(cleaned, '(?s)[^\s\x0B].*?(?:[.!?][\s\x0B]|\z)') AS matches
    FROM (SELECT DISTINCT cleaned FROM texts)
), split AS (
    SELECT cleaned, CAST(generate_subscripts(matches, 1) - 1 AS INTEGER) AS pos,
           regexp_replace(unnest(matches), '[\s\x0B]+\z', '') AS sentence
    FROM found
), measured AS (
    SELECT *, row_number() OVER (ORDER BY cleaned, pos) AS sentence_no,
           regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+(?:''\p{L}+)?') AS tokens,
           CAST(length(regexp_replace(sentence, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS INTEGER)
               AS units
    FROM split
), uses AS (
    SELECT sentence_no, unnest(tokens) AS word, unnest(list_prepend('', tokens)) AS previous
    FROM measured
), sums AS (
    SELECT sentence_no, sum(if(previous IN ('not', 'no', 'never'), -weight, weight)) AS total
    FROM uses JOIN lexicon USING (word)
    GROUP BY sentence_no
)
SELECT cleaned, pos, sentence, units, tokens, CAST(coalesce(total, 0) AS BIGINT) AS score,
       CASE WHEN score <= -4 THEN 0 WHEN score <= -1 THEN 1 WHEN score = 0 THEN 2
            WHEN score <= 3 THEN 3 ELSE 4 END AS sentiment,
       row_number() OVER (PARTITION BY cleaned ORDER BY units DESC, pos) = 1 AS deciding
FROM measured LEFT JOIN sums USING (sentence_no)
