SELECT post_id, pos, sentence FROM ${sentence_sentiment}
