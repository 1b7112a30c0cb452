-- The latest version of every submission, scored, as one row for each scale.
{scored_rows},
current_scores AS (
  SELECT DISTINCT s.response_id, s.country, CAST(s.submitted_at AS DATE) AS day,
    s.depression_score, s.anxiety_score, s.stress_score
  FROM scored s
  JOIN (SELECT response_id, max(loaded_at) AS latest FROM responses GROUP BY response_id) v
    ON v.response_id = s.response_id AND v.latest = s.loaded_at
),
scale_scores AS (
  SELECT response_id, country, day, 'depression' AS scale, depression_score AS score FROM current_scores
  UNION ALL SELECT response_id, country, day, 'anxiety', anxiety_score FROM current_scores
  UNION ALL SELECT response_id, country, day, 'stress', stress_score FROM current_scores
)
