WITH parsed AS ${parsed_records}
SELECT key_word, tweet, likes, rts, sentiment FROM ${export_flow}
