-- The enclosing query's "parsed" messages that live counts use, classified and numbered per id.
WITH texts AS (
    SELECT *, regexp_replace(text, 'http[^\r\n]*?[^\s\x0B]+', ' ', 'g') AS cleaned,
           row_number() OVER (PARTITION BY id ORDER BY appended_at, partition_no, log_offset)
               AS delivery
    FROM parsed
    WHERE id IS NOT NULL AND text IS NOT NULL
)
SELECT * FROM ${classified_texts}
