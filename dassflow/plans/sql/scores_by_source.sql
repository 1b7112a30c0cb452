WITH {scored_rows},
labels AS (SELECT * FROM (VALUES (0, 'other'), (1, 'front page'), (2, 'search engine')) AS t(code, label))
SELECT l.label AS source_label, CAST(s.source AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS n,
  avg(depression_score) AS avg_depression_score, avg(anxiety_score) AS avg_anxiety_score,
  avg(stress_score) AS avg_stress_score, avg(Extraversion) AS avg_Extraversion,
  avg(Agreeableness) AS avg_Agreeableness, avg(Conscientiousness) AS avg_Conscientiousness,
  avg(Emotional_Stability) AS avg_Emotional_Stability, avg(Openness_to_Experiences) AS avg_Openness_to_Experiences
FROM scored s JOIN labels l ON l.code = s.source
GROUP BY l.label, s.source
