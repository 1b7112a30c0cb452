WITH {scored_rows}
SELECT CAST(count(stress_score) AS BIGINT) AS n, avg(stress_score) AS mean, stddev_samp(stress_score) AS rmse
FROM scored
