SELECT concat_ws(',', key_word, sentiment, count) AS value FROM ${count_by_keyword_sentiment}
