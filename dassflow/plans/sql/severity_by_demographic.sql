WITH {scored_rows}, {decoded_rows}, {severity_positions},
cats AS (
  SELECT 'gender' AS dimension, gender_type AS category, * FROM decoded
  UNION ALL SELECT 'engnat', engnat_type, * FROM decoded
  UNION ALL SELECT 'orientation', orientation_type, * FROM decoded
  UNION ALL SELECT 'religion', religion_type, * FROM decoded
  UNION ALL SELECT 'race', race_type, * FROM decoded
  UNION ALL SELECT 'married', married_type, * FROM decoded
  UNION ALL SELECT 'age_group', age_group, * FROM decoded
  UNION ALL SELECT 'education', education_type, * FROM decoded
),
bands AS (
  SELECT dimension, category, 'depression' AS scale, depression_severity AS band FROM cats
  UNION ALL SELECT dimension, category, 'anxiety', anxiety_severity FROM cats
  UNION ALL SELECT dimension, category, 'stress', stress_severity FROM cats
),
counts AS (
  SELECT b.dimension, b.category, b.scale, b.band, o.position AS band_position, count(*) AS n
  FROM bands b JOIN band_order o ON o.band = b.band
  GROUP BY ALL
)
SELECT dimension, category, scale, band, CAST(band_position AS INTEGER) AS band_position, CAST(n AS BIGINT) AS n,
  n / sum(n) OVER (PARTITION BY dimension, category, scale) AS share
FROM counts
