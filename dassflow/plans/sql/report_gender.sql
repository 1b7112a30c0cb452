WITH {scored_rows}, {decoded_rows}
SELECT d.gender_type, CAST(c.position AS INTEGER) AS position, {report_means}
FROM decoded d JOIN (SELECT DISTINCT label, position FROM codebook WHERE codebook = 'gender') c ON c.label = d.gender_type
GROUP BY d.gender_type, c.position
