SELECT post_id, min(rule_id) AS rule_id, coalesce(arg_min(label, rule_id), 'Other') AS key_word
FROM (SELECT post_id, lower(cleaned) AS lowered FROM ${distinct_posts} WHERE text IS NOT NULL)
LEFT JOIN keyword_rules ON term <> '' AND contains(lowered, lower(term))
GROUP BY post_id
