WITH {scored_rows}, {decoded_rows}
SELECT d.education_type, CAST(CASE WHEN d.education_type IS NULL THEN 0 ELSE c.position + 1 END AS INTEGER) AS position,
  {report_means}
FROM decoded d LEFT JOIN (SELECT DISTINCT label, position FROM codebook WHERE codebook = 'education') c
  ON c.label = d.education_type
GROUP BY d.education_type, c.position
