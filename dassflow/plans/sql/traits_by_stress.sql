WITH {scored_rows}, {decoded_rows}, {severity_positions}
SELECT d.stress_severity, CAST(o.position AS INTEGER) AS position, {report_means}
FROM decoded d JOIN band_order o ON o.band = d.stress_severity
GROUP BY d.stress_severity, o.position
