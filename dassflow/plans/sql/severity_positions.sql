-- Report order of the five severity bands.
band_order AS (
  SELECT * FROM (VALUES ('Normal', 0), ('Mild', 1), ('Moderate', 2), ('Severe', 3), ('Extremely Severe', 4)) AS t(band, position)
)
