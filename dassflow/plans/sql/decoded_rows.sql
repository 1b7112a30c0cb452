-- Scored rows with the seven coded answers replaced by codebook labels and an age band.
codebook AS (
  SELECT DISTINCT codebook, code, label, position FROM codebooks
),
decoded AS (
  SELECT s.response_id, s.submitted_at, s.loaded_at, s.country, s.source, s.introelapse, s.testelapse,
    s.surveyelapse, s.urban, s.age, s.screensize, s.uniquenetworklocation, s.hand, s.voted, s.familysize, s.major,
    s.Extraversion, s.Agreeableness, s.Conscientiousness, s.Emotional_Stability, s.Openness_to_Experiences,
    s.depression_score, s.anxiety_score, s.stress_score,
    s.depression_severity, s.anxiety_severity, s.stress_severity,
    ed.label AS education_type, ge.label AS gender_type, en.label AS engnat_type, ori.label AS orientation_type,
    rel.label AS religion_type, ra.label AS race_type, ma.label AS married_type,
    CASE WHEN s.age >= 0 AND s.age < 18 THEN 'Below 18'
         WHEN s.age >= 18 AND s.age < 25 THEN '18-24'
         WHEN s.age >= 25 AND s.age < 35 THEN '25-34'
         WHEN s.age >= 35 THEN '35 and above' END AS age_group
  FROM scored s
  LEFT JOIN codebook ed ON ed.codebook = 'education' AND ed.code = s.education
  LEFT JOIN codebook ge ON ge.codebook = 'gender' AND ge.code = s.gender
  LEFT JOIN codebook en ON en.codebook = 'engnat' AND en.code = s.engnat
  LEFT JOIN codebook ori ON ori.codebook = 'orientation' AND ori.code = s.orientation
  LEFT JOIN codebook rel ON rel.codebook = 'religion' AND rel.code = s.religion
  LEFT JOIN codebook ra ON ra.codebook = 'race' AND ra.code = s.race
  LEFT JOIN codebook ma ON ma.codebook = 'married' AND ma.code = s.married
)
