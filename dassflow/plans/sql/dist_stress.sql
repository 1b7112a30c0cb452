WITH {scored_rows}, {severity_positions}
SELECT s.stress_severity, CAST(count(*) AS BIGINT) AS count, CAST(o.position AS INTEGER) AS position
FROM scored s JOIN band_order o ON o.band = s.stress_severity
GROUP BY s.stress_severity, o.position
