SELECT tag, key_word, count(*) AS posts, count(DISTINCT user_id) AS authors,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive
FROM ${classified_posts} JOIN ${post_tags} USING (post_id)
GROUP BY ALL
