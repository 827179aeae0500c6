SELECT post_id, key_word, score, sentiment FROM ${classified_posts}
