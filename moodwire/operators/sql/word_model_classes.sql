-- The enclosing query's "classified" rows with the class and margin that the word model gives.
WITH uses AS (
    SELECT sentence, unnest(tokens) AS token FROM (SELECT DISTINCT sentence, tokens FROM classified)
), evidence AS (
    SELECT sentence, [sum(w0), sum(w1), sum(w2), sum(w3), sum(w4)] AS sums
    FROM uses JOIN model_weights USING (token)
    GROUP BY sentence
)
SELECT classified.*,
       CASE WHEN sentence IS NULL THEN 0 WHEN sums IS NULL THEN 2
            ELSE list_position(sums, list_max(sums)) - 1 END AS model_sentiment,
       CAST(list_sort(sums)[5] - list_sort(sums)[4] AS BIGINT) AS margin
FROM classified LEFT JOIN evidence USING (sentence)
