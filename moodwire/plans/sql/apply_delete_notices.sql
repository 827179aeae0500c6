SELECT id, key_word, sentiment FROM ${first_posts} WHERE NOT withdrawn
