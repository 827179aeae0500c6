SELECT connection_id, count(*) AS lines, count(DISTINCT id) FILTER (text IS NOT NULL) AS delivered,
       coalesce(max(track) FILTER (track >= 0), 0) AS withheld,
       delivered / nullif(CAST(delivered AS DOUBLE) + withheld, 0) AS coverage
FROM ${parsed_feed}
GROUP BY connection_id
