SELECT label, lower(term) AS term,
       '(^|[^\p{L}\p{N}_])' || regexp_escape(lower(term)) || '([^\p{L}\p{N}_]|\z)' AS pattern
FROM keyword_rules
WHERE term <> ''
