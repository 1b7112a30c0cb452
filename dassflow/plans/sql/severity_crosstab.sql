WITH {scored_rows}, {severity_positions}
SELECT s.depression_severity, s.anxiety_severity, s.stress_severity,
  CAST(d.position AS INTEGER) AS depression_position, CAST(a.position AS INTEGER) AS anxiety_position,
  CAST(t.position AS INTEGER) AS stress_position, CAST(count(*) AS BIGINT) AS n
FROM scored s
JOIN band_order d ON d.band = s.depression_severity
JOIN band_order a ON a.band = s.anxiety_severity
JOIN band_order t ON t.band = s.stress_severity
GROUP BY ALL
