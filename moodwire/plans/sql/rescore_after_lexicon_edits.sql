WITH latest AS (
    SELECT word, weight FROM lexicon_edits QUALIFY edit_id = max(edit_id) OVER (PARTITION BY word)
), edited AS (
    SELECT word, weight FROM lexicon ANTI JOIN latest USING (word)
    UNION ALL
    SELECT word, weight FROM latest WHERE weight IS NOT NULL
), rescored AS (
    WITH lexicon AS (SELECT * FROM edited)
    SELECT post_id, sentiment AS new_sentiment FROM ${classified_posts}
)
SELECT post_id, key_word, sentiment AS old_sentiment, new_sentiment
FROM ${classified_posts} JOIN rescored USING (post_id)
WHERE sentiment <> new_sentiment
