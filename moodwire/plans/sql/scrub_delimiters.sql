SELECT DISTINCT post_id, regexp_replace(text, '[,"\n]', ' ', 'g') AS text
FROM posts
WHERE text IS NOT NULL
