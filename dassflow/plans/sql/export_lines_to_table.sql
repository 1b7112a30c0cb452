WITH {classified_export_lines}, {typed_export_rows}
SELECT * FROM typed_exports
