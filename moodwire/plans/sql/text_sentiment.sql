SELECT sentence_id, sentiment FROM ${classified_ratings}
