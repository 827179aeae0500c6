SELECT post_id, sentence
FROM (SELECT DISTINCT post_id FROM posts) LEFT JOIN ${classified_posts} USING (post_id)
