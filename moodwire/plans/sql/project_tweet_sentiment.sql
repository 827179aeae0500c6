SELECT id, key_word, sentiment FROM ${live_records}
