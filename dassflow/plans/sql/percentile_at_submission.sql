WITH {current_scores},
dated AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS norm_date
  FROM (SELECT DISTINCT day FROM current_scores WHERE day IS NOT NULL)
),
daily AS (
  SELECT day, scale, score, count(*) AS n FROM scale_scores WHERE score IS NOT NULL GROUP BY ALL
),
norms AS (
  SELECT d.day, d.norm_date, c.scale, c.score, sum(c.n) AS n
  FROM dated d JOIN daily c ON c.day BETWEEN d.norm_date - 364 AND d.norm_date
  GROUP BY ALL
)
SELECT s.response_id, s.scale, s.score, d.norm_date,
  CAST(coalesce(sum(n.n), 0) AS BIGINT) AS norm_n,
  CASE WHEN s.score IS NOT NULL AND sum(n.n) > 0
       THEN 100.0 * coalesce(sum(n.n) FILTER (WHERE n.score <= s.score), 0) / sum(n.n) END AS percentile
FROM scale_scores s
LEFT JOIN dated d ON d.day = s.day
LEFT JOIN norms n ON n.day = s.day AND n.scale = s.scale
GROUP BY s.response_id, s.scale, s.score, d.norm_date
