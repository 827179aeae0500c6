-- Every window of every benchmark item, held against every run of words in the documents.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT DISTINCT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, md5(text) AS content, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), words AS (
    SELECT doc_id, item_id, content, least(len(words), 10) AS width,
        generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
), runs AS (
    SELECT doc_id, item_id, width, place, list(word) OVER (
        PARTITION BY doc_id, item_id, content ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM words
), windows AS (
    SELECT DISTINCT item_id, width, run FROM runs WHERE doc_id IS NULL AND len(run) = width
), candidates AS (
    SELECT doc_id, place, run[:unnest((SELECT list(DISTINCT width) FROM windows))] AS run
    FROM runs
    WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM candidates JOIN windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
