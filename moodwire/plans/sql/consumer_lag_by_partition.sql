WITH saved AS (
    SELECT run_id, partition_no,
           first(next_offset ORDER BY next_offset IS NULL, saved_at DESC, next_offset DESC)
               AS saved_offset
    FROM saved_offsets GROUP BY ALL
), paired AS (
    SELECT *, log_offset >= coalesce(saved_offset, log_offset) AS is_unread
    FROM saved LEFT JOIN topic_records USING (partition_no)
)
SELECT run_id, partition_no, saved_offset, max(log_offset) + 1 AS end_offset,
       end_offset - least(end_offset, greatest(saved_offset, min(log_offset))) AS offset_lag,
       count(*) FILTER (is_unread) AS unread,
       min(appended_at) FILTER (is_unread) AS oldest_unread_at
FROM paired GROUP BY run_id, partition_no, saved_offset
