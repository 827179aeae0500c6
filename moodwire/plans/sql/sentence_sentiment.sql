WITH texts AS ${distinct_posts}
SELECT post_id, pos, sentence, units, score, sentiment, deciding
FROM texts JOIN ${scored_sentences} USING (cleaned)
