WITH occurrences AS (
    SELECT post_id, key_word, unnest(tokens) AS word, unnest(list_prepend('', tokens)) AS previous
    FROM ${classified_posts}
)
SELECT key_word, word, count(*) AS uses,
       count(*) FILTER (previous IN ('not', 'no', 'never')) AS negated,
       count(DISTINCT post_id) AS posts, weight * (uses - 2 * negated) AS contribution
FROM occurrences JOIN lexicon USING (word)
GROUP BY key_word, word, weight
