WITH {as_coded_rows}, {severity_positions},
long AS (
  SELECT 'dist_depression' AS report, s.depression_severity AS category, o.position, s.*
  FROM coded s JOIN band_order o ON o.band = s.depression_severity
  UNION ALL SELECT 'dist_anxiety', s.anxiety_severity, o.position, s.*
  FROM coded s JOIN band_order o ON o.band = s.anxiety_severity
  UNION ALL SELECT 'dist_stress', s.stress_severity, o.position, s.*
  FROM coded s JOIN band_order o ON o.band = s.stress_severity
),
decoded_long AS (
  SELECT 'traits_by_depression' AS report, d.depression_severity AS category, o.position, d.*
  FROM coded_decoded d JOIN band_order o ON o.band = d.depression_severity
  UNION ALL SELECT 'traits_by_anxiety', d.anxiety_severity, o.position, d.*
  FROM coded_decoded d JOIN band_order o ON o.band = d.anxiety_severity
  UNION ALL SELECT 'traits_by_stress', d.stress_severity, o.position, d.*
  FROM coded_decoded d JOIN band_order o ON o.band = d.stress_severity
  UNION ALL SELECT 'report_gender', d.gender_type, c.position, d.*
  FROM coded_decoded d JOIN coded_books c ON c.codebook = 'gender' AND c.label = d.gender_type
  UNION ALL SELECT 'report_engnat', d.engnat_type, c.position, d.*
  FROM coded_decoded d JOIN coded_books c ON c.codebook = 'engnat' AND c.label = d.engnat_type
  UNION ALL SELECT 'report_orientation', d.orientation_type, c.position, d.*
  FROM coded_decoded d JOIN coded_books c ON c.codebook = 'orientation' AND c.label = d.orientation_type
  UNION ALL SELECT 'report_religion', d.religion_type, c.position, d.*
  FROM coded_decoded d JOIN coded_books c ON c.codebook = 'religion' AND c.label = d.religion_type
  UNION ALL SELECT 'report_race', d.race_type, c.position, d.*
  FROM coded_decoded d JOIN coded_books c ON c.codebook = 'race' AND c.label = d.race_type
  UNION ALL SELECT 'report_married', d.married_type, c.position, d.*
  FROM coded_decoded d JOIN coded_books c ON c.codebook = 'married' AND c.label = d.married_type
  UNION ALL SELECT 'report_age_group', d.age_group,
    CASE d.age_group WHEN 'Below 18' THEN 0 WHEN '18-24' THEN 1 WHEN '25-34' THEN 2 ELSE 3 END, d.*
  FROM coded_decoded d
  UNION ALL SELECT 'report_education', d.education_type, c.position, d.*
  FROM coded_decoded d JOIN coded_books c ON c.codebook = 'education' AND c.label = d.education_type
),
both_long AS (
  SELECT report, category, position, depression_score, anxiety_score, stress_score, Extraversion, Agreeableness,
    Conscientiousness, Emotional_Stability, Openness_to_Experiences FROM long
  UNION ALL
  SELECT report, category, position, depression_score, anxiety_score, stress_score, Extraversion, Agreeableness,
    Conscientiousness, Emotional_Stability, Openness_to_Experiences FROM decoded_long
)
SELECT report, category, CAST(position AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS n,
  avg(depression_score) AS avg_depression_score, avg(anxiety_score) AS avg_anxiety_score,
  avg(stress_score) AS avg_stress_score, avg(Extraversion) AS avg_Extraversion,
  avg(Agreeableness) AS avg_Agreeableness, avg(Conscientiousness) AS avg_Conscientiousness,
  avg(Emotional_Stability) AS avg_Emotional_Stability, avg(Openness_to_Experiences) AS avg_Openness_to_Experiences
FROM both_long
GROUP BY report, category, position
