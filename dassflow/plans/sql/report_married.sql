WITH {scored_rows}, {decoded_rows}
SELECT d.married_type, CAST(c.position AS INTEGER) AS position, {report_means}
FROM decoded d JOIN (SELECT DISTINCT label, position FROM codebook WHERE codebook = 'married') c ON c.label = d.married_type
GROUP BY d.married_type, c.position
