SELECT min(post_id) AS first_post_id, wording, count(*) AS posts,
       count(DISTINCT user_id) AS authors, min(received_at) AS first_at, max(received_at) AS last_at
FROM ${campaign_posts}
GROUP BY wording
