WITH {scored_rows},
per_country AS (
  SELECT country, CAST(count(*) AS BIGINT) AS n, avg(depression_score) AS avg_depression_score,
    avg(anxiety_score) AS avg_anxiety_score, avg(stress_score) AS avg_stress_score
  FROM scored GROUP BY country
)
SELECT country, n,
  CAST(row_number() OVER (ORDER BY n DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
  avg_depression_score, avg_anxiety_score, avg_stress_score
FROM per_country
