WITH {scored_rows},
long AS (
  SELECT 'depression' AS scale, depression_score AS score FROM scored
  UNION ALL SELECT 'anxiety', anxiety_score FROM scored
  UNION ALL SELECT 'stress', stress_score FROM scored
),
grid AS (
  SELECT s.scale, CAST(g.score AS INTEGER) AS score
  FROM (VALUES ('depression'), ('anxiety'), ('stress')) AS s(scale), range(0, 43) AS g(score)
),
counts AS (
  SELECT g.scale, g.score, CAST(count(l.score) AS BIGINT) AS n
  FROM grid g LEFT JOIN long l ON l.scale = g.scale AND l.score = g.score
  GROUP BY g.scale, g.score
)
SELECT scale, score, n,
  CAST(sum(n) OVER (PARTITION BY scale ORDER BY score) AS BIGINT) AS cum_n,
  CASE WHEN sum(n) OVER (PARTITION BY scale) > 0
       THEN 100.0 * sum(n) OVER (PARTITION BY scale ORDER BY score) / sum(n) OVER (PARTITION BY scale) END AS percentile
FROM counts
