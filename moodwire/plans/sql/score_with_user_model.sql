WITH classified AS ${classified_posts}
SELECT post_id, key_word, model_sentiment AS sentiment, margin FROM ${word_model_classes}
