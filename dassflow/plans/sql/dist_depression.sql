WITH {scored_rows}, {severity_positions}
SELECT s.depression_severity, CAST(count(*) AS BIGINT) AS count, CAST(o.position AS INTEGER) AS position
FROM scored s JOIN band_order o ON o.band = s.depression_severity
GROUP BY s.depression_severity, o.position
