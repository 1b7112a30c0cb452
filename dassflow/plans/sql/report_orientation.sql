WITH {scored_rows}, {decoded_rows}
SELECT d.orientation_type, CAST(c.position AS INTEGER) AS position, {report_means}
FROM decoded d JOIN (SELECT DISTINCT label, position FROM codebook WHERE codebook = 'orientation') c ON c.label = d.orientation_type
GROUP BY d.orientation_type, c.position
