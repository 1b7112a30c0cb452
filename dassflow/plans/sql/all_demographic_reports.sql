WITH {scored_rows}, {decoded_rows},
long AS (
  SELECT 'gender' AS dimension, 0 AS dim_order, d.gender_type AS category, c.position AS position, d.*
  FROM decoded d JOIN codebook c ON c.codebook = 'gender' AND c.label = d.gender_type
  UNION ALL
  SELECT 'engnat', 1, d.engnat_type, c.position, d.*
  FROM decoded d JOIN codebook c ON c.codebook = 'engnat' AND c.label = d.engnat_type
  UNION ALL
  SELECT 'orientation', 2, d.orientation_type, c.position, d.*
  FROM decoded d JOIN codebook c ON c.codebook = 'orientation' AND c.label = d.orientation_type
  UNION ALL
  SELECT 'religion', 3, d.religion_type, c.position, d.*
  FROM decoded d JOIN codebook c ON c.codebook = 'religion' AND c.label = d.religion_type
  UNION ALL
  SELECT 'race', 4, d.race_type, c.position, d.*
  FROM decoded d JOIN codebook c ON c.codebook = 'race' AND c.label = d.race_type
  UNION ALL
  SELECT 'married', 5, d.married_type, c.position, d.*
  FROM decoded d JOIN codebook c ON c.codebook = 'married' AND c.label = d.married_type
  UNION ALL
  SELECT 'age_group', 6, d.age_group,
    CASE d.age_group WHEN 'Below 18' THEN 0 WHEN '18-24' THEN 1 WHEN '25-34' THEN 2 ELSE 3 END, d.*
  FROM decoded d WHERE d.age_group IS NOT NULL
  UNION ALL
  SELECT 'education', 7, d.education_type, CASE WHEN d.education_type IS NULL THEN 0 ELSE c.position + 1 END, d.*
  FROM decoded d LEFT JOIN codebook c ON c.codebook = 'education' AND c.label = d.education_type
)
SELECT dimension, category, CAST(position AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS n,
  avg(depression_score) AS avg_depression_score, avg(anxiety_score) AS avg_anxiety_score,
  avg(stress_score) AS avg_stress_score, avg(Extraversion) AS avg_Extraversion,
  avg(Agreeableness) AS avg_Agreeableness, avg(Conscientiousness) AS avg_Conscientiousness,
  avg(Emotional_Stability) AS avg_Emotional_Stability, avg(Openness_to_Experiences) AS avg_Openness_to_Experiences
FROM long
GROUP BY dimension, category, position
