WITH {classified_export_lines}, {typed_export_rows},
versions AS (
  SELECT response_id, max(loaded_at) AS latest FROM responses GROUP BY response_id
),
current_rows AS (
  SELECT DISTINCT r.* FROM responses r JOIN versions v ON v.response_id = r.response_id AND r.loaded_at = v.latest
),
newest_exports AS (
  SELECT * FROM typed_exports
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT response_id, submitted_at, answers, shown_at, elapsed_ms, tipi, country, source, introelapse, testelapse,
  surveyelapse, education, urban, gender, engnat, age, screensize, uniquenetworklocation, hand, religion,
  orientation, race, voted, married, familysize, major, client_version, 'export' AS origin
FROM newest_exports
UNION ALL
SELECT c.response_id, c.submitted_at,
  [c.Q1A, c.Q2A, c.Q3A, c.Q4A, c.Q5A, c.Q6A, c.Q7A, c.Q8A, c.Q9A, c.Q10A, c.Q11A, c.Q12A, c.Q13A, c.Q14A,
   c.Q15A, c.Q16A, c.Q17A, c.Q18A, c.Q19A, c.Q20A, c.Q21A, c.Q22A, c.Q23A, c.Q24A, c.Q25A, c.Q26A, c.Q27A, c.Q28A,
   c.Q29A, c.Q30A, c.Q31A, c.Q32A, c.Q33A, c.Q34A, c.Q35A, c.Q36A, c.Q37A, c.Q38A, c.Q39A, c.Q40A, c.Q41A, c.Q42A],
  [c.Q1I, c.Q2I, c.Q3I, c.Q4I, c.Q5I, c.Q6I, c.Q7I, c.Q8I, c.Q9I, c.Q10I, c.Q11I, c.Q12I, c.Q13I, c.Q14I,
   c.Q15I, c.Q16I, c.Q17I, c.Q18I, c.Q19I, c.Q20I, c.Q21I, c.Q22I, c.Q23I, c.Q24I, c.Q25I, c.Q26I, c.Q27I, c.Q28I,
   c.Q29I, c.Q30I, c.Q31I, c.Q32I, c.Q33I, c.Q34I, c.Q35I, c.Q36I, c.Q37I, c.Q38I, c.Q39I, c.Q40I, c.Q41I, c.Q42I],
  [c.Q1E, c.Q2E, c.Q3E, c.Q4E, c.Q5E, c.Q6E, c.Q7E, c.Q8E, c.Q9E, c.Q10E, c.Q11E, c.Q12E, c.Q13E, c.Q14E,
   c.Q15E, c.Q16E, c.Q17E, c.Q18E, c.Q19E, c.Q20E, c.Q21E, c.Q22E, c.Q23E, c.Q24E, c.Q25E, c.Q26E, c.Q27E, c.Q28E,
   c.Q29E, c.Q30E, c.Q31E, c.Q32E, c.Q33E, c.Q34E, c.Q35E, c.Q36E, c.Q37E, c.Q38E, c.Q39E, c.Q40E, c.Q41E, c.Q42E],
  [c.TIPI1, c.TIPI2, c.TIPI3, c.TIPI4, c.TIPI5, c.TIPI6, c.TIPI7, c.TIPI8, c.TIPI9, c.TIPI10],
  c.country, c.source, c.introelapse, c.testelapse, c.surveyelapse, c.education, c.urban, c.gender, c.engnat,
  c.age, c.screensize, c.uniquenetworklocation, c.hand, c.religion, c.orientation, c.race, c.voted, c.married,
  c.familysize, c.major, c.client_version, 'responses'
FROM current_rows c
WHERE c.response_id NOT IN (SELECT response_id FROM typed_exports WHERE response_id IS NOT NULL)
