-- The enclosing query's "texts" with the keyword and the deciding sentence of "cleaned".
SELECT texts.*, if(contains(lower(cleaned), 'corv'), 'Corv', 'Nuvel') AS key_word,
       sentence, tokens, score, coalesce(sentiment, 0) AS sentiment
FROM texts LEFT JOIN (SELECT * FROM ${scored_sentences} WHERE deciding) USING (cleaned)
WHERE cleaned IS NOT NULL
