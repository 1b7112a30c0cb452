WITH {scored_rows}, {severity_positions}
SELECT s.anxiety_severity, CAST(count(*) AS BIGINT) AS count, CAST(o.position AS INTEGER) AS position
FROM scored s JOIN band_order o ON o.band = s.anxiety_severity
GROUP BY s.anxiety_severity, o.position
