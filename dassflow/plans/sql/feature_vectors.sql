WITH {scored_rows},
items AS (
  SELECT CASE WHEN Q1A BETWEEN 1 AND 4 THEN Q1A - 1 END AS Q1A,
    CASE WHEN Q2A BETWEEN 1 AND 4 THEN Q2A - 1 END AS Q2A,
    CASE WHEN Q3A BETWEEN 1 AND 4 THEN Q3A - 1 END AS Q3A,
    row_number() OVER () AS rid
  FROM responses
),
scored_numbered AS (SELECT *, row_number() OVER () AS rid FROM scored),
country_counts AS (
  SELECT country, count(*) AS n FROM responses WHERE country IS NOT NULL GROUP BY country
),
country_ranks AS (
  SELECT country, row_number() OVER (ORDER BY n DESC, country ASC) - 1 AS idx FROM country_counts
),
usable AS (
  SELECT s.*, i.Q1A, i.Q2A, i.Q3A FROM scored_numbered s JOIN items i ON i.rid = s.rid
  WHERE s.stress_score IS NOT NULL AND i.Q1A IS NOT NULL AND i.Q2A IS NOT NULL AND i.Q3A IS NOT NULL
    AND s.source IS NOT NULL AND s.introelapse IS NOT NULL AND s.testelapse IS NOT NULL AND s.surveyelapse IS NOT NULL
    AND s.Agreeableness IS NOT NULL AND s.Conscientiousness IS NOT NULL AND s.Emotional_Stability IS NOT NULL
    AND s.Extraversion IS NOT NULL AND s.Openness_to_Experiences IS NOT NULL AND s.education IS NOT NULL
    AND s.urban IS NOT NULL AND s.gender IS NOT NULL AND s.engnat IS NOT NULL AND s.age IS NOT NULL
    AND s.screensize IS NOT NULL AND s.uniquenetworklocation IS NOT NULL AND s.hand IS NOT NULL
    AND s.religion IS NOT NULL AND s.orientation IS NOT NULL AND s.race IS NOT NULL AND s.voted IS NOT NULL
    AND s.married IS NOT NULL AND s.familysize IS NOT NULL
)
SELECT u.response_id, u.loaded_at,
  [CAST(u.Q1A AS DOUBLE), u.Q2A, u.Q3A, coalesce(c.idx, (SELECT count(*) FROM country_counts)), u.source,
   u.introelapse, u.testelapse, u.surveyelapse, u.Agreeableness, u.Conscientiousness, u.Emotional_Stability,
   u.Extraversion, u.Openness_to_Experiences, u.education, u.urban, u.gender, u.engnat, u.age, u.screensize,
   u.uniquenetworklocation, u.hand, u.religion, u.orientation, u.race, u.voted, u.married, u.familysize] AS features,
  u.stress_score AS label
FROM usable u LEFT JOIN country_ranks c ON c.country = u.country
