SELECT partition_no, log_offset, id_str, text, favorite_count, retweet_count FROM ${parsed_records}
