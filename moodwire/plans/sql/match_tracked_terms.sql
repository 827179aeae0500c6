WITH texts AS (SELECT post_id, text FROM posts)
SELECT DISTINCT post_id, term FROM texts JOIN ${mentioned_rules} USING (text)
