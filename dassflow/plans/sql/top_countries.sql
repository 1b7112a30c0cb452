WITH per_country AS (
  SELECT country, CAST(count(*) AS BIGINT) AS n FROM responses WHERE country IS NOT NULL GROUP BY country
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, country ASC) AS INTEGER) AS rank, country, n
FROM per_country
QUALIFY rank <= 10
