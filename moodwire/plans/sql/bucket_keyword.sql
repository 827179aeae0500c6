SELECT label, key_word, count(*) AS lines
FROM ${checked_export_lines}
WHERE reason IS NULL
GROUP BY ALL
