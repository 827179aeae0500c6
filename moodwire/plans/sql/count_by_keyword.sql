SELECT key_word, count(*) AS total FROM ${load_export_files} GROUP BY ALL
