WITH {classified_export_lines}
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS header_lines,
  CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank_lines,
  CAST(count(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS BIGINT) AS valid_lines,
  CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS bad_lines,
  bool_and(crlf) AS crlf
FROM export_classified GROUP BY file_name
