WITH {scored_rows}, {decoded_rows}
SELECT age_group, gender_type, CAST(count(*) AS BIGINT) AS n,
  avg(depression_score) AS avg_depression_score, avg(anxiety_score) AS avg_anxiety_score,
  avg(stress_score) AS avg_stress_score, avg(Extraversion) AS avg_Extraversion,
  avg(Agreeableness) AS avg_Agreeableness, avg(Conscientiousness) AS avg_Conscientiousness,
  avg(Emotional_Stability) AS avg_Emotional_Stability, avg(Openness_to_Experiences) AS avg_Openness_to_Experiences
FROM decoded
GROUP BY age_group, gender_type
