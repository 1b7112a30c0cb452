WITH items AS (SELECT DISTINCT item, min_value, max_value FROM scale_items),
cells AS (
  SELECT item, NULLIF(value, -2147483648) AS value
  FROM (
    UNPIVOT (SELECT COALESCE(COLUMNS('^(Q[0-9]+A|TIPI[0-9]+)$'), -2147483648) FROM responses)
    ON COLUMNS('^(Q[0-9]+A|TIPI[0-9]+)$') INTO NAME item VALUE value
  )
)
SELECT c.item, CAST(c.value AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS n,
  coalesce(c.value BETWEEN i.min_value AND i.max_value, false) AS valid
FROM cells c JOIN items i ON i.item = c.item
GROUP BY c.item, c.value, i.min_value, i.max_value
