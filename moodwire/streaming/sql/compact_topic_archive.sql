WITH parsed AS ${parsed_records}, judged AS (
    SELECT *, coalesce(list_has_any(
               json_extract_string(body, ['$.id', '$.id_str', '$.retweeted_status.id']),
               (SELECT list(deleted_id::VARCHAR) FROM parsed WHERE deleted_id IS NOT NULL)
           ), false) AS erased
    FROM parsed
)
SELECT partition_no, log_offset, appended_at, erased, if(erased, NULL, message) AS value FROM judged
