WITH {scored_rows},
items AS (
  SELECT CASE WHEN Q1A BETWEEN 1 AND 4 THEN Q1A - 1 END AS Q1A,
    CASE WHEN Q2A BETWEEN 1 AND 4 THEN Q2A - 1 END AS Q2A,
    CASE WHEN Q3A BETWEEN 1 AND 4 THEN Q3A - 1 END AS Q3A,
    row_number() OVER () AS rid
  FROM responses
),
scored_numbered AS (SELECT *, row_number() OVER () AS rid FROM scored)
SELECT s.response_id, s.loaded_at, i.Q1A, i.Q2A, i.Q3A, s.country, s.source, s.introelapse, s.testelapse,
  s.surveyelapse, s.Agreeableness, s.Conscientiousness, s.Emotional_Stability, s.Extraversion,
  s.Openness_to_Experiences, s.education, s.urban, s.gender, s.engnat, s.age, s.screensize,
  s.uniquenetworklocation, s.hand, s.religion, s.orientation, s.race, s.voted, s.married, s.familysize,
  s.stress_score AS label
FROM scored_numbered s JOIN items i ON i.rid = s.rid
