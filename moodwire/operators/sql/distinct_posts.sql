-- The archive without copies, and each text with its links blanked.
SELECT DISTINCT *, regexp_replace(text, 'http[^\r\n]*?[^\s\x0B]+', ' ', 'g') AS cleaned
FROM posts
