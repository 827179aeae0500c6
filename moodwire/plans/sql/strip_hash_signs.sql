SELECT DISTINCT post_id, replace(text, '#', '') AS text FROM posts WHERE text IS NOT NULL
