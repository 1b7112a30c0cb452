WITH {scored_rows}, {decoded_rows}
SELECT * EXCLUDE (age_group) FROM decoded
