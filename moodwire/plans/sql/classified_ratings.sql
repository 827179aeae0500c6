WITH texts AS (
    SELECT *, regexp_replace(text, 'http[^\r\n]*?[^\s\x0B]+', ' ', 'g') AS cleaned
    FROM labeled_sentences
)
SELECT * FROM ${classified_texts}
