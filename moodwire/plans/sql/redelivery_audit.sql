SELECT id_str, count(*) AS copies,
       count(DISTINCT (text, favorite_count, retweet_count)) AS variants,
       count(DISTINCT partition_no) AS partitions,
       min(appended_at) AS first_at, max(appended_at) AS last_at
FROM ${parsed_records}
WHERE id_str IS NOT NULL AND text IS NOT NULL
GROUP BY id_str
HAVING copies > 1
