SELECT id,
       make_timestamp(epoch_us(try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y'))) AS created_at,
       user_id, text, repost_of_id, favorite_count AS likes, reply_count, appended_at
FROM ${parsed_records}
WHERE id IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY appended_at DESC, partition_no DESC, log_offset DESC) = 1
