SELECT DISTINCT post_id, regexp_replace(text, 'http[^\r\n]*?[^\s\x0B]+', '', 'g') AS text
FROM posts
WHERE text IS NOT NULL
