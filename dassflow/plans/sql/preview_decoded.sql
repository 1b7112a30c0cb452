WITH {scored_rows}, {decoded_rows}
SELECT * EXCLUDE (age_group) FROM decoded ORDER BY response_id, loaded_at LIMIT 10
