WITH revised AS (
  SELECT response_id FROM responses GROUP BY response_id HAVING count(DISTINCT loaded_at) > 1
),
versions AS (
  SELECT DISTINCT r.* FROM responses r WHERE r.response_id IN (SELECT response_id FROM revised)
),
as_text AS (
  SELECT response_id, loaded_at, strftime(timezone('UTC', submitted_at), '%Y-%m-%d %H:%M:%S') AS submitted_at,
    CAST(COLUMNS('^(Q[0-9]+[AIE]|TIPI[0-9]+|source|introelapse|testelapse|surveyelapse|education|urban|gender|engnat|age|screensize|uniquenetworklocation|hand|religion|orientation|race|voted|married|familysize)$') AS VARCHAR),
    country, major, client_version
  FROM versions
),
cells AS (
  SELECT response_id, loaded_at, "column", NULLIF(value, chr(0)) AS value
  FROM (
    UNPIVOT (SELECT response_id, loaded_at, COALESCE(COLUMNS(* EXCLUDE (response_id, loaded_at)), chr(0)) FROM as_text)
    ON COLUMNS(* EXCLUDE (response_id, loaded_at)) INTO NAME "column" VALUE value
  )
),
paired AS (
  SELECT response_id, "column",
    lag(loaded_at) OVER (PARTITION BY response_id, "column" ORDER BY loaded_at) AS from_loaded_at,
    loaded_at AS to_loaded_at,
    lag(value) OVER (PARTITION BY response_id, "column" ORDER BY loaded_at) AS old_value,
    value AS new_value
  FROM cells
)
SELECT response_id, from_loaded_at, to_loaded_at, "column", old_value, new_value
FROM paired
WHERE from_loaded_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
