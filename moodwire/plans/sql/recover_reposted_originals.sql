WITH live AS ${live_records}, reposts AS (
    SELECT * FROM live
    WHERE repost_of_id IS NOT NULL AND json_type(body, '$.retweeted_status.text') = 'VARCHAR'
    QUALIFY delivery = min(delivery) OVER (PARTITION BY id)
), texts AS (
    SELECT repost_of_id AS original_id,
           first(json_extract_string(body, '$.retweeted_status.text')
                 ORDER BY appended_at, partition_no, log_offset) AS quoted,
           regexp_replace(quoted, 'http[^\r\n]*?[^\s\x0B]+', ' ', 'g') AS cleaned
    FROM reposts GROUP BY repost_of_id
)
SELECT original_id, quoted AS text, o.key_word, o.sentiment,
       original_id IN (SELECT id FROM live) AS delivered, count(*) AS reposts,
       count(*) FILTER (r.key_word <> o.key_word) AS other_key_word,
       count(*) FILTER (r.sentiment <> o.sentiment) AS other_sentiment
FROM ${classified_texts} o JOIN reposts r ON r.repost_of_id = original_id
WHERE original_id NOT IN (SELECT deleted_id FROM ${parsed_records} WHERE deleted_id IS NOT NULL)
GROUP BY original_id, quoted, o.key_word, o.sentiment
