SELECT file_id, line_no, if(reason IS NULL, key_word, NULL) AS key_word,
       if(reason IS NULL, sentiment, NULL) AS sentiment, reason
FROM ${checked_export_lines}
