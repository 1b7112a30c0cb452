WITH {scored_rows}, {decoded_rows}
SELECT d.race_type, CAST(c.position AS INTEGER) AS position, {report_means}
FROM decoded d JOIN (SELECT DISTINCT label, position FROM codebook WHERE codebook = 'race') c ON c.label = d.race_type
GROUP BY d.race_type, c.position
