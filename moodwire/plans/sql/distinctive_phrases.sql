WITH sided AS (
    SELECT post_id, cleaned, key_word, if(sentiment < 2, 'negative', 'positive') AS side
    FROM ${classified_posts}
    WHERE sentiment <> 2
), pairs AS (
    WITH texts AS (SELECT cleaned FROM sided)
    SELECT post_id, key_word, side, unnest(tokens[:-2]) || ' ' || unnest(tokens[2:]) AS phrase
    FROM sided JOIN ${scored_sentences} USING (cleaned)
), counts AS (
    SELECT key_word, side, phrase, count(DISTINCT post_id) AS own,
           CAST(sum(own) OVER (PARTITION BY key_word, phrase) - own AS BIGINT) AS other
    FROM pairs
    GROUP BY key_word, side, phrase
), sizes AS (
    SELECT key_word, side, count(*) AS own_size,
           sum(own_size) OVER (PARTITION BY key_word) - own_size AS other_size
    FROM sided
    GROUP BY key_word, side
)
SELECT key_word, side,
       CAST(row_number() OVER (PARTITION BY key_word, side
                               ORDER BY (own + 1) / (other + 1) DESC, own DESC, phrase)
            AS INTEGER) AS rank,
       phrase, own AS posts, other AS other_posts,
       ((own + 1) / (own_size + 1)) / ((other + 1) / (other_size + 1)) AS ratio
FROM counts JOIN sizes USING (key_word, side)
WHERE own >= 2
QUALIFY rank <= 25
