-- Every 100-byte string of the corpus in order, and the bytes that its later occurrences cover.
WITH places AS (
    SELECT doc_id, encode(text) AS content, unnest(range(1, strlen(text) + 1)) AS place
    FROM documents
), strings AS (
    SELECT doc_id, place, content[place:place + 99] AS ahead FROM places
), starts AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte, octet_length(ahead) = 100
        AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM strings
), covered AS (
    SELECT doc_id, place, byte,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
    FROM starts
), spans AS (
    SELECT *,
        removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
