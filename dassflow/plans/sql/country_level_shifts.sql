WITH {current_scores},
known AS (
  SELECT country, scale, day, score FROM scale_scores WHERE country IS NOT NULL AND day IS NOT NULL AND score IS NOT NULL
),
days AS (SELECT DISTINCT country, scale, day FROM known),
compared AS (
  SELECT d.country, d.scale, d.day,
    count(*) FILTER (WHERE k.day < d.day) AS n_before, avg(k.score) FILTER (WHERE k.day < d.day) AS mean_before,
    count(*) FILTER (WHERE k.day >= d.day) AS n_after, avg(k.score) FILTER (WHERE k.day >= d.day) AS mean_after,
    var_samp(k.score) FILTER (WHERE k.day < d.day) AS v_before, var_samp(k.score) FILTER (WHERE k.day >= d.day) AS v_after
  FROM days d JOIN known k ON k.country = d.country AND k.scale = d.scale AND k.day BETWEEN d.day - 90 AND d.day + 89
  GROUP BY ALL
),
shifted AS (
  SELECT country, scale, day, n_before, mean_before, n_after, mean_after,
    CASE WHEN n_before >= 30 AND n_after >= 30 AND v_before / n_before + v_after / n_after > 0
         THEN round((mean_after - mean_before) / sqrt(v_before / n_before + v_after / n_after), 6) END AS shift
  FROM compared
)
SELECT s.country, s.scale, s.day, s.n_before, s.mean_before, s.n_after, s.mean_after, s.shift,
  coalesce(abs(s.shift) >= 3 AND abs(s.shift) >= (
    SELECT max(abs(o.shift)) FROM shifted o
    WHERE o.country = s.country AND o.scale = s.scale AND o.day BETWEEN s.day - 90 AND s.day + 90
  ), false) AS is_shift
FROM shifted s
