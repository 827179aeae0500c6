WITH texts AS ${distinct_posts}
SELECT * FROM ${classified_texts}
