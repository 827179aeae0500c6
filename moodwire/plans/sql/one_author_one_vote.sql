WITH votes AS (
    SELECT CAST(created_at AS DATE) AS day, key_word, user_id, count(*) AS written,
           sum(sign(sentiment - 2)) AS net
    FROM ${classified_posts}
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT day, key_word, count(*) AS authors, count(*) FILTER (net > 0) AS favourable,
       count(*) FILTER (net < 0) AS unfavourable,
       (favourable - unfavourable) / authors AS author_net,
       sum(net) / sum(written) AS post_net, max(written) / sum(written) AS top_author_share
FROM votes
GROUP BY day, key_word
