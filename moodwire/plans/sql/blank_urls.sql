SELECT post_id, cleaned AS text FROM ${distinct_posts} WHERE cleaned IS NOT NULL
