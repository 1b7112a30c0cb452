WITH counts AS (
  SELECT country, CAST(count(*) AS BIGINT) AS n FROM responses WHERE country IS NOT NULL GROUP BY country
),
ranked AS (
  SELECT country, n, CAST(row_number() OVER (ORDER BY n DESC, country ASC) - 1 AS DOUBLE) AS country_index FROM counts
)
SELECT * FROM ranked
UNION ALL
SELECT NULL, (SELECT CAST(count(*) AS BIGINT) FROM responses WHERE country IS NULL),
  CAST((SELECT count(*) FROM counts) AS DOUBLE)
