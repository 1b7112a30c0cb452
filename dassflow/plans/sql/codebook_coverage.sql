WITH codes AS (
  SELECT 'education' AS codebook, education AS code FROM responses
  UNION ALL SELECT 'gender', gender FROM responses
  UNION ALL SELECT 'engnat', engnat FROM responses
  UNION ALL SELECT 'orientation', orientation FROM responses
  UNION ALL SELECT 'religion', religion FROM responses
  UNION ALL SELECT 'race', race FROM responses
  UNION ALL SELECT 'married', married FROM responses
),
counts AS (SELECT codebook, code, count(*) AS n FROM codes GROUP BY codebook, code),
labels AS (SELECT DISTINCT codebook, code, label FROM codebooks)
SELECT c.codebook, CAST(c.code AS INTEGER) AS code, l.label, CAST(c.n AS BIGINT) AS n
FROM counts c LEFT JOIN labels l ON l.codebook = c.codebook AND l.code = c.code
