WITH {scored_rows}, {decoded_rows}
SELECT d.age_group,
  CAST(CASE d.age_group WHEN 'Below 18' THEN 0 WHEN '18-24' THEN 1 WHEN '25-34' THEN 2 ELSE 3 END AS INTEGER) AS position,
  {report_means}
FROM decoded d
WHERE d.age_group IS NOT NULL
GROUP BY d.age_group
