WITH {scored_rows}, {severity_positions},
long AS (
  SELECT CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE) AS month, 'depression' AS scale, depression_severity AS band FROM scored
  UNION ALL SELECT CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE), 'anxiety', anxiety_severity FROM scored
  UNION ALL SELECT CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE), 'stress', stress_severity FROM scored
)
SELECT l.month, l.scale, l.band, CAST(o.position AS INTEGER) AS band_position, CAST(count(*) AS BIGINT) AS n
FROM long l JOIN band_order o ON o.band = l.band
GROUP BY ALL
