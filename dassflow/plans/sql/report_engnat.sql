WITH {scored_rows}, {decoded_rows}
SELECT d.engnat_type, CAST(c.position AS INTEGER) AS position, {report_means}
FROM decoded d JOIN (SELECT DISTINCT label, position FROM codebook WHERE codebook = 'engnat') c ON c.label = d.engnat_type
GROUP BY d.engnat_type, c.position
