WITH {classified_export_lines}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, reason, "column", text AS line
FROM export_classified WHERE reason IS NOT NULL
