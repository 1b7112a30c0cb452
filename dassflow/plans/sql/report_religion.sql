WITH {scored_rows}, {decoded_rows}
SELECT d.religion_type, CAST(c.position AS INTEGER) AS position, {report_means}
FROM decoded d JOIN (SELECT DISTINCT label, position FROM codebook WHERE codebook = 'religion') c ON c.label = d.religion_type
GROUP BY d.religion_type, c.position
