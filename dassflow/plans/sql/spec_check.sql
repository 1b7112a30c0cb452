WITH ordered AS (
  SELECT *, lag(hi) OVER (PARTITION BY scale ORDER BY position) AS prev_hi,
    row_number() OVER (PARTITION BY scale ORDER BY position) AS rn,
    count(*) OVER (PARTITION BY scale) AS cnt
  FROM (SELECT DISTINCT scale, band, position, lo, hi FROM score_bands)
),
sizes AS (
  SELECT unnest(['depression', 'anxiety', 'stress', 'Extraversion', 'Agreeableness', 'Conscientiousness',
    'Emotional_Stability', 'Openness_to_Experiences']) AS scale,
    unnest([14, 14, 14, 2, 2, 2, 2, 2]) AS size
)
SELECT 'codebooks' AS "table", codebook AS name, CAST(code AS VARCHAR) AS detail, 'repeated_code' AS problem
FROM codebooks GROUP BY codebook, code HAVING count(*) > 1
UNION ALL
SELECT 'codebooks', codebook, label, 'repeated_label' FROM codebooks GROUP BY codebook, label HAVING count(DISTINCT code) > 1
UNION ALL
SELECT 'scale_items', 'DASS', item, 'item_not_once' FROM (SELECT 'Q' || CAST(j AS VARCHAR) || 'A' AS item FROM range(1, 43) AS t(j))
WHERE item NOT IN (SELECT item FROM scale_items WHERE scale IN ('depression', 'anxiety', 'stress'))
UNION ALL
SELECT DISTINCT 'scale_items', scale, item, 'item_not_once' FROM scale_items
WHERE item IN (SELECT item FROM scale_items GROUP BY item HAVING count(*) > 1)
UNION ALL
SELECT 'scale_items', s.scale, CAST(count(DISTINCT i.item) AS VARCHAR), 'scale_size'
FROM sizes s LEFT JOIN scale_items i ON i.scale = s.scale GROUP BY s.scale, s.size HAVING count(DISTINCT i.item) <> s.size
UNION ALL
SELECT 'score_bands', scale, band, 'band_gap' FROM ordered
WHERE (rn = 1 AND lo <> 0) OR (rn > 1 AND lo IS DISTINCT FROM prev_hi) OR (rn < cnt AND hi IS NULL)
