WITH times AS (
  SELECT regexp_extract(item, '^(Q[0-9]+)', 1) AS item, NULLIF(value, -2147483648) AS ms
  FROM (
    UNPIVOT (SELECT COALESCE(COLUMNS('^Q[0-9]+E$'), -2147483648) FROM responses)
    ON COLUMNS('^Q[0-9]+E$') INTO NAME item VALUE value
  )
),
positions AS (
  SELECT regexp_extract(item, '^(Q[0-9]+)', 1) AS item, avg(value) AS mean_position
  FROM (UNPIVOT (SELECT COLUMNS('^Q[0-9]+I$') FROM responses) ON COLUMNS('^Q[0-9]+I$') INTO NAME item VALUE value)
  GROUP BY 1
),
time_stats AS (
  SELECT item, CAST(count(ms) AS BIGINT) AS n, avg(ms) AS mean_ms, CAST(min(ms) AS INTEGER) AS min_ms,
    CAST(max(ms) AS INTEGER) AS max_ms
  FROM times GROUP BY item
)
SELECT t.item, t.n, t.mean_ms, t.min_ms, t.max_ms, p.mean_position
FROM time_stats t LEFT JOIN positions p ON p.item = t.item
