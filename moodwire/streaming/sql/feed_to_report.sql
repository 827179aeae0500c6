WITH parsed AS ${tracked_feed}
SELECT key_word, count(sentiment) AS total,
       count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive
FROM (VALUES ('Corv'), ('Nuvel')) AS names(key_word)
LEFT JOIN (SELECT * FROM ${export_flow} WHERE delivery = 1) USING (key_word)
GROUP BY key_word
