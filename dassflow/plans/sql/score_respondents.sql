WITH {scored_rows}
SELECT * FROM scored
