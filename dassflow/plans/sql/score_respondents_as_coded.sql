WITH {as_coded_rows}
SELECT * FROM coded_decoded
