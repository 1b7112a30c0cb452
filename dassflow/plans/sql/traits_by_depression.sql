WITH {scored_rows}, {decoded_rows}, {severity_positions}
SELECT d.depression_severity, CAST(o.position AS INTEGER) AS position, {report_means}
FROM decoded d JOIN band_order o ON o.band = d.depression_severity
GROUP BY d.depression_severity, o.position
