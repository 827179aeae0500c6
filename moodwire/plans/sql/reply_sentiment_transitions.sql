WITH classified AS ${classified_posts}
SELECT parent.key_word, parent.sentiment AS parent_sentiment, reply.sentiment AS reply_sentiment,
       count(*) AS replies,
       count(*) / sum(count(*)) OVER (PARTITION BY parent.key_word, parent.sentiment) AS share
FROM classified AS reply JOIN classified AS parent ON parent.post_id = reply.reply_to_id
WHERE parent.post_id <> reply.post_id
GROUP BY 1, 2, 3
