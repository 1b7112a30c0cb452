WITH {scored_rows}, {decoded_rows}, {severity_positions}
SELECT d.anxiety_severity, CAST(o.position AS INTEGER) AS position, {report_means}
FROM decoded d JOIN band_order o ON o.band = d.anxiety_severity
GROUP BY d.anxiety_severity, o.position
