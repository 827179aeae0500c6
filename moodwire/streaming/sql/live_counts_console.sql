SELECT * FROM ${count_by_keyword_sentiment}
