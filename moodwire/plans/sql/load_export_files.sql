SELECT * EXCLUDE (label, reason) FROM ${checked_export_lines} WHERE reason IS NULL
