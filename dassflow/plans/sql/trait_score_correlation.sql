WITH {scored_rows},
pairs AS (
  SELECT t.trait, s.score,
    CASE t.trait WHEN 'Extraversion' THEN Extraversion WHEN 'Agreeableness' THEN Agreeableness
      WHEN 'Conscientiousness' THEN Conscientiousness WHEN 'Emotional_Stability' THEN Emotional_Stability
      ELSE Openness_to_Experiences END AS x,
    CAST(CASE s.score WHEN 'depression_score' THEN depression_score WHEN 'anxiety_score' THEN anxiety_score
      ELSE stress_score END AS DOUBLE) AS y
  FROM scored,
    (VALUES ('Extraversion'), ('Agreeableness'), ('Conscientiousness'), ('Emotional_Stability'), ('Openness_to_Experiences')) AS t(trait),
    (VALUES ('depression_score'), ('anxiety_score'), ('stress_score')) AS s(score)
),
sums AS (
  SELECT trait, score, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM pairs GROUP BY trait, score
)
SELECT trait, score, CAST(n AS BIGINT) AS n,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
FROM sums
