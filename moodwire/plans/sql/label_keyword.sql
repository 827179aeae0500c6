SELECT post_id, key_word FROM ${classified_posts}
