-- Each campaign's least author is passed along shared campaigns to every greater author it reaches.
WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT wording, user_id, min(user_id) OVER (PARTITION BY wording) AS leader
    FROM ${campaign_posts}
), links AS MATERIALIZED (
    SELECT user_id, leader AS other FROM members UNION SELECT leader, user_id FROM members
), reached AS (
    SELECT leader AS user_id, leader FROM members
    UNION
    SELECT other, leader FROM reached JOIN links USING (user_id) WHERE leader < other
)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, campaigns
FROM (SELECT user_id, min(leader) AS ring_id FROM reached GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS campaigns FROM members GROUP BY user_id) USING (user_id)
