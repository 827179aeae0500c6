WITH texts AS ${parsed_feed}
SELECT DISTINCT label, line_id, message AS value FROM texts JOIN ${mentioned_rules} USING (text)
