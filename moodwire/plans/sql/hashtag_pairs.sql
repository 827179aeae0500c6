WITH tags AS (SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM ${post_tags})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, a.uses AS posts_a, b.uses AS posts_b,
       count(*) * (SELECT count(DISTINCT post_id) FROM tags) / (a.uses * b.uses) AS lift
FROM tags AS a JOIN tags AS b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
HAVING count(*) >= 2
