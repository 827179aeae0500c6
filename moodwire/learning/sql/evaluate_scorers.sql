WITH classified AS (
    SELECT * FROM ${classified_ratings} WHERE label BETWEEN 0 AND 4
), guesses AS (
    SELECT label, unnest(['lexicon', 'model']) AS scorer,
           unnest([sentiment, model_sentiment]) AS guess
    FROM ${word_model_classes}
), classes AS (
    SELECT scorer, unnest([0, 1, 2, 3, 4]) AS sentiment
    FROM (VALUES ('lexicon'), ('model')) AS scorers(scorer)
)
SELECT scorer, sentiment, count(*) FILTER (label = sentiment) AS labeled,
       count(*) FILTER (guess = sentiment) AS predicted,
       count(*) FILTER (label = sentiment AND guess = sentiment) AS correct,
       correct / nullif(predicted, 0) AS precision, correct / nullif(labeled, 0) AS recall
FROM classes LEFT JOIN guesses USING (scorer)
GROUP BY scorer, sentiment
