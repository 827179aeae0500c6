SELECT concat(key_word, ',', tweet, ',', likes, ',', rts, ',', sentiment) AS line
FROM ${detail_export}
