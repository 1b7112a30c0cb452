WITH items AS (SELECT DISTINCT item, min_value, max_value FROM scale_items),
item_cells AS (
  SELECT response_id, loaded_at, item AS "column", NULLIF(value, -2147483648) AS value
  FROM (
    UNPIVOT (SELECT response_id, loaded_at, COALESCE(COLUMNS('^(Q[0-9]+A|TIPI[0-9]+)$'), -2147483648) FROM responses)
    ON COLUMNS('^(Q[0-9]+A|TIPI[0-9]+)$') INTO NAME item VALUE value
  )
),
bad_items AS (
  SELECT c.response_id, c.loaded_at, c."column", c.value
  FROM item_cells c JOIN items i ON i.item = c."column"
  WHERE c.value IS NULL OR c.value NOT BETWEEN i.min_value AND i.max_value
),
codes AS (
  SELECT response_id, loaded_at, 'education' AS "column", education AS value FROM responses
  UNION ALL SELECT response_id, loaded_at, 'gender', gender FROM responses
  UNION ALL SELECT response_id, loaded_at, 'engnat', engnat FROM responses
  UNION ALL SELECT response_id, loaded_at, 'orientation', orientation FROM responses
  UNION ALL SELECT response_id, loaded_at, 'religion', religion FROM responses
  UNION ALL SELECT response_id, loaded_at, 'race', race FROM responses
  UNION ALL SELECT response_id, loaded_at, 'married', married FROM responses
),
bad_codes AS (
  SELECT c.* FROM codes c
  WHERE NOT EXISTS (SELECT 1 FROM codebooks b WHERE b.codebook = c."column" AND b.code = c.value)
)
SELECT DISTINCT response_id, loaded_at, "column", CAST(value AS INTEGER) AS value,
  CASE WHEN value IS NULL OR value = 0 THEN 'missing' ELSE 'out_of_range' END AS problem
FROM (SELECT * FROM bad_items UNION ALL SELECT * FROM bad_codes)
