-- The original analysis's arithmetic: no range checks, TIPI reversal as |x - 8|,
-- Openness computed from Extraversion's items, catch-all top severity band.
coded_base AS (
  SELECT response_id, submitted_at, loaded_at,
    country, source, introelapse, testelapse, surveyelapse, education, urban, gender, engnat, age, screensize, uniquenetworklocation, hand, religion, orientation, race, voted, married, familysize, major,
    (TIPI1 + abs(TIPI6 - 8)) / 2.0 AS Extraversion,
    (abs(TIPI2 - 8) + TIPI7) / 2.0 AS Agreeableness,
    (TIPI3 + abs(TIPI8 - 8)) / 2.0 AS Conscientiousness,
    (abs(TIPI4 - 8) + TIPI9) / 2.0 AS Emotional_Stability,
    (TIPI1 + abs(TIPI6 - 8)) / 2.0 AS Openness_to_Experiences,
    CAST(
        (Q3A - 1)
      + (Q5A - 1)
      + (Q10A - 1)
      + (Q13A - 1)
      + (Q16A - 1)
      + (Q17A - 1)
      + (Q21A - 1)
      + (Q24A - 1)
      + (Q26A - 1)
      + (Q31A - 1)
      + (Q34A - 1)
      + (Q37A - 1)
      + (Q38A - 1)
      + (Q42A - 1)
      AS INTEGER) AS depression_score,
    CAST(
        (Q2A - 1)
      + (Q4A - 1)
      + (Q7A - 1)
      + (Q9A - 1)
      + (Q15A - 1)
      + (Q19A - 1)
      + (Q20A - 1)
      + (Q23A - 1)
      + (Q25A - 1)
      + (Q28A - 1)
      + (Q30A - 1)
      + (Q36A - 1)
      + (Q40A - 1)
      + (Q41A - 1)
      AS INTEGER) AS anxiety_score,
    CAST(
        (Q1A - 1)
      + (Q6A - 1)
      + (Q8A - 1)
      + (Q11A - 1)
      + (Q12A - 1)
      + (Q14A - 1)
      + (Q18A - 1)
      + (Q22A - 1)
      + (Q27A - 1)
      + (Q29A - 1)
      + (Q32A - 1)
      + (Q33A - 1)
      + (Q35A - 1)
      + (Q39A - 1)
      AS INTEGER) AS stress_score
  FROM responses
),
coded AS (
  SELECT *,
    CASE WHEN depression_score >= 0 AND depression_score < 10 THEN 'Normal'
         WHEN depression_score >= 10 AND depression_score < 14 THEN 'Mild'
         WHEN depression_score >= 14 AND depression_score < 21 THEN 'Moderate'
         WHEN depression_score >= 21 AND depression_score < 28 THEN 'Severe'
         ELSE 'Extremely Severe' END AS depression_severity,
    CASE WHEN anxiety_score >= 0 AND anxiety_score < 8 THEN 'Normal'
         WHEN anxiety_score >= 8 AND anxiety_score < 10 THEN 'Mild'
         WHEN anxiety_score >= 10 AND anxiety_score < 15 THEN 'Moderate'
         WHEN anxiety_score >= 15 AND anxiety_score < 20 THEN 'Severe'
         ELSE 'Extremely Severe' END AS anxiety_severity,
    CASE WHEN stress_score >= 0 AND stress_score < 15 THEN 'Normal'
         WHEN stress_score >= 15 AND stress_score < 19 THEN 'Mild'
         WHEN stress_score >= 19 AND stress_score < 26 THEN 'Moderate'
         WHEN stress_score >= 26 AND stress_score < 33 THEN 'Severe'
         ELSE 'Extremely Severe' END AS stress_severity,
    CASE WHEN age >= 0 AND age < 18 THEN 'Below 18'
         WHEN age >= 18 AND age < 24 THEN '18-24'
         WHEN age >= 25 AND age < 34 THEN '25-34'
         ELSE '35 and above' END AS age_group
  FROM coded_base
),
-- The original analysis's education codebook: code 3 twice, no code 4.
coded_education AS (
  SELECT * FROM (VALUES (1, '< High school', 0), (2, 'High school', 1), (3, 'University', 2), (3, 'Graduate', 3))
    AS t(code, label, position)
),
coded_books AS (
  SELECT codebook, code, label, position FROM (SELECT DISTINCT codebook, code, label, position FROM codebooks)
  WHERE codebook <> 'education'
  UNION ALL SELECT 'education', code, label, position FROM coded_education
),
coded_decoded AS (
  SELECT s.response_id, s.submitted_at, s.loaded_at, s.country, s.source, s.introelapse, s.testelapse,
    s.surveyelapse, s.urban, s.age, s.screensize, s.uniquenetworklocation, s.hand, s.voted, s.familysize, s.major,
    s.Extraversion, s.Agreeableness, s.Conscientiousness, s.Emotional_Stability, s.Openness_to_Experiences,
    s.depression_score, s.anxiety_score, s.stress_score,
    s.depression_severity, s.anxiety_severity, s.stress_severity,
    ed.label AS education_type, ge.label AS gender_type, en.label AS engnat_type, ori.label AS orientation_type,
    rel.label AS religion_type, ra.label AS race_type, ma.label AS married_type, s.age_group
  FROM coded s
  LEFT JOIN coded_books ed ON ed.codebook = 'education' AND ed.code = s.education
  LEFT JOIN coded_books ge ON ge.codebook = 'gender' AND ge.code = s.gender
  LEFT JOIN coded_books en ON en.codebook = 'engnat' AND en.code = s.engnat
  LEFT JOIN coded_books ori ON ori.codebook = 'orientation' AND ori.code = s.orientation
  LEFT JOIN coded_books rel ON rel.codebook = 'religion' AND rel.code = s.religion
  LEFT JOIN coded_books ra ON ra.codebook = 'race' AND ra.code = s.race
  LEFT JOIN coded_books ma ON ma.codebook = 'married' AND ma.code = s.married
)
