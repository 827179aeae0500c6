WITH parsed AS ${parsed_records}, exported AS ${export_flow}
SELECT 'position' AS dedup_key, key_word, tweet, likes, rts, sentiment FROM exported
UNION ALL
SELECT 'reading', key_word, tweet, likes, rts, sentiment FROM exported
QUALIFY row_number() OVER (PARTITION BY id_str, likes, rts
                           ORDER BY appended_at, partition_no, log_offset) = 1
