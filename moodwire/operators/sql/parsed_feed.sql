WITH raw AS (SELECT * FROM feed_lines)
SELECT * FROM ${parsed_messages}
