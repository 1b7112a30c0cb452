-- One scored row per stored response (copies kept): traits, scale sums, severity bands.
-- Items count only within their valid range; DASS items score answer - 1.
scored_base AS (
  SELECT response_id, submitted_at, loaded_at,
    country, source, introelapse, testelapse, surveyelapse, education, urban, gender, engnat, age, screensize, uniquenetworklocation, hand, religion, orientation, race, voted, married, familysize, major,
    ((CASE WHEN TIPI1 BETWEEN 1 AND 7 THEN TIPI1 END) + (8 - (CASE WHEN TIPI6 BETWEEN 1 AND 7 THEN TIPI6 END))) / 2.0 AS Extraversion,
    ((8 - (CASE WHEN TIPI2 BETWEEN 1 AND 7 THEN TIPI2 END)) + (CASE WHEN TIPI7 BETWEEN 1 AND 7 THEN TIPI7 END)) / 2.0 AS Agreeableness,
    ((CASE WHEN TIPI3 BETWEEN 1 AND 7 THEN TIPI3 END) + (8 - (CASE WHEN TIPI8 BETWEEN 1 AND 7 THEN TIPI8 END))) / 2.0 AS Conscientiousness,
    ((8 - (CASE WHEN TIPI4 BETWEEN 1 AND 7 THEN TIPI4 END)) + (CASE WHEN TIPI9 BETWEEN 1 AND 7 THEN TIPI9 END)) / 2.0 AS Emotional_Stability,
    ((CASE WHEN TIPI5 BETWEEN 1 AND 7 THEN TIPI5 END) + (8 - (CASE WHEN TIPI10 BETWEEN 1 AND 7 THEN TIPI10 END))) / 2.0 AS Openness_to_Experiences,
    CAST(
        (CASE WHEN Q3A BETWEEN 1 AND 4 THEN Q3A - 1 END)
      + (CASE WHEN Q5A BETWEEN 1 AND 4 THEN Q5A - 1 END)
      + (CASE WHEN Q10A BETWEEN 1 AND 4 THEN Q10A - 1 END)
      + (CASE WHEN Q13A BETWEEN 1 AND 4 THEN Q13A - 1 END)
      + (CASE WHEN Q16A BETWEEN 1 AND 4 THEN Q16A - 1 END)
      + (CASE WHEN Q17A BETWEEN 1 AND 4 THEN Q17A - 1 END)
      + (CASE WHEN Q21A BETWEEN 1 AND 4 THEN Q21A - 1 END)
      + (CASE WHEN Q24A BETWEEN 1 AND 4 THEN Q24A - 1 END)
      + (CASE WHEN Q26A BETWEEN 1 AND 4 THEN Q26A - 1 END)
      + (CASE WHEN Q31A BETWEEN 1 AND 4 THEN Q31A - 1 END)
      + (CASE WHEN Q34A BETWEEN 1 AND 4 THEN Q34A - 1 END)
      + (CASE WHEN Q37A BETWEEN 1 AND 4 THEN Q37A - 1 END)
      + (CASE WHEN Q38A BETWEEN 1 AND 4 THEN Q38A - 1 END)
      + (CASE WHEN Q42A BETWEEN 1 AND 4 THEN Q42A - 1 END)
      AS INTEGER) AS depression_score,
    CAST(
        (CASE WHEN Q2A BETWEEN 1 AND 4 THEN Q2A - 1 END)
      + (CASE WHEN Q4A BETWEEN 1 AND 4 THEN Q4A - 1 END)
      + (CASE WHEN Q7A BETWEEN 1 AND 4 THEN Q7A - 1 END)
      + (CASE WHEN Q9A BETWEEN 1 AND 4 THEN Q9A - 1 END)
      + (CASE WHEN Q15A BETWEEN 1 AND 4 THEN Q15A - 1 END)
      + (CASE WHEN Q19A BETWEEN 1 AND 4 THEN Q19A - 1 END)
      + (CASE WHEN Q20A BETWEEN 1 AND 4 THEN Q20A - 1 END)
      + (CASE WHEN Q23A BETWEEN 1 AND 4 THEN Q23A - 1 END)
      + (CASE WHEN Q25A BETWEEN 1 AND 4 THEN Q25A - 1 END)
      + (CASE WHEN Q28A BETWEEN 1 AND 4 THEN Q28A - 1 END)
      + (CASE WHEN Q30A BETWEEN 1 AND 4 THEN Q30A - 1 END)
      + (CASE WHEN Q36A BETWEEN 1 AND 4 THEN Q36A - 1 END)
      + (CASE WHEN Q40A BETWEEN 1 AND 4 THEN Q40A - 1 END)
      + (CASE WHEN Q41A BETWEEN 1 AND 4 THEN Q41A - 1 END)
      AS INTEGER) AS anxiety_score,
    CAST(
        (CASE WHEN Q1A BETWEEN 1 AND 4 THEN Q1A - 1 END)
      + (CASE WHEN Q6A BETWEEN 1 AND 4 THEN Q6A - 1 END)
      + (CASE WHEN Q8A BETWEEN 1 AND 4 THEN Q8A - 1 END)
      + (CASE WHEN Q11A BETWEEN 1 AND 4 THEN Q11A - 1 END)
      + (CASE WHEN Q12A BETWEEN 1 AND 4 THEN Q12A - 1 END)
      + (CASE WHEN Q14A BETWEEN 1 AND 4 THEN Q14A - 1 END)
      + (CASE WHEN Q18A BETWEEN 1 AND 4 THEN Q18A - 1 END)
      + (CASE WHEN Q22A BETWEEN 1 AND 4 THEN Q22A - 1 END)
      + (CASE WHEN Q27A BETWEEN 1 AND 4 THEN Q27A - 1 END)
      + (CASE WHEN Q29A BETWEEN 1 AND 4 THEN Q29A - 1 END)
      + (CASE WHEN Q32A BETWEEN 1 AND 4 THEN Q32A - 1 END)
      + (CASE WHEN Q33A BETWEEN 1 AND 4 THEN Q33A - 1 END)
      + (CASE WHEN Q35A BETWEEN 1 AND 4 THEN Q35A - 1 END)
      + (CASE WHEN Q39A BETWEEN 1 AND 4 THEN Q39A - 1 END)
      AS INTEGER) AS stress_score
  FROM responses
),
scored AS (
  SELECT *,
    CASE WHEN depression_score >= 0 AND depression_score < 10 THEN 'Normal'
         WHEN depression_score >= 10 AND depression_score < 14 THEN 'Mild'
         WHEN depression_score >= 14 AND depression_score < 21 THEN 'Moderate'
         WHEN depression_score >= 21 AND depression_score < 28 THEN 'Severe'
         WHEN depression_score >= 28 THEN 'Extremely Severe' END AS depression_severity,
    CASE WHEN anxiety_score >= 0 AND anxiety_score < 8 THEN 'Normal'
         WHEN anxiety_score >= 8 AND anxiety_score < 10 THEN 'Mild'
         WHEN anxiety_score >= 10 AND anxiety_score < 15 THEN 'Moderate'
         WHEN anxiety_score >= 15 AND anxiety_score < 20 THEN 'Severe'
         WHEN anxiety_score >= 20 THEN 'Extremely Severe' END AS anxiety_severity,
    CASE WHEN stress_score >= 0 AND stress_score < 15 THEN 'Normal'
         WHEN stress_score >= 15 AND stress_score < 19 THEN 'Mild'
         WHEN stress_score >= 19 AND stress_score < 26 THEN 'Moderate'
         WHEN stress_score >= 26 AND stress_score < 33 THEN 'Severe'
         WHEN stress_score >= 33 THEN 'Extremely Severe' END AS stress_severity
  FROM scored_base
)
