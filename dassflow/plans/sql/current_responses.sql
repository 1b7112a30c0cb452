WITH versions AS (
  SELECT response_id, max(loaded_at) AS latest, count(DISTINCT loaded_at) AS versions
  FROM responses GROUP BY response_id
),
latest_rows AS (
  SELECT DISTINCT r.* FROM responses r JOIN versions v ON v.response_id = r.response_id AND r.loaded_at = v.latest
)
SELECT l.response_id, l.submitted_at, l.loaded_at,
  [l.Q1A, l.Q2A, l.Q3A, l.Q4A, l.Q5A, l.Q6A, l.Q7A, l.Q8A, l.Q9A, l.Q10A, l.Q11A, l.Q12A, l.Q13A, l.Q14A, l.Q15A, l.Q16A, l.Q17A, l.Q18A, l.Q19A, l.Q20A, l.Q21A, l.Q22A, l.Q23A, l.Q24A, l.Q25A, l.Q26A, l.Q27A, l.Q28A, l.Q29A, l.Q30A, l.Q31A, l.Q32A, l.Q33A, l.Q34A, l.Q35A, l.Q36A, l.Q37A, l.Q38A, l.Q39A, l.Q40A, l.Q41A, l.Q42A] AS answers,
  [l.Q1I, l.Q2I, l.Q3I, l.Q4I, l.Q5I, l.Q6I, l.Q7I, l.Q8I, l.Q9I, l.Q10I, l.Q11I, l.Q12I, l.Q13I, l.Q14I, l.Q15I, l.Q16I, l.Q17I, l.Q18I, l.Q19I, l.Q20I, l.Q21I, l.Q22I, l.Q23I, l.Q24I, l.Q25I, l.Q26I, l.Q27I, l.Q28I, l.Q29I, l.Q30I, l.Q31I, l.Q32I, l.Q33I, l.Q34I, l.Q35I, l.Q36I, l.Q37I, l.Q38I, l.Q39I, l.Q40I, l.Q41I, l.Q42I] AS shown_at,
  [l.Q1E, l.Q2E, l.Q3E, l.Q4E, l.Q5E, l.Q6E, l.Q7E, l.Q8E, l.Q9E, l.Q10E, l.Q11E, l.Q12E, l.Q13E, l.Q14E, l.Q15E, l.Q16E, l.Q17E, l.Q18E, l.Q19E, l.Q20E, l.Q21E, l.Q22E, l.Q23E, l.Q24E, l.Q25E, l.Q26E, l.Q27E, l.Q28E, l.Q29E, l.Q30E, l.Q31E, l.Q32E, l.Q33E, l.Q34E, l.Q35E, l.Q36E, l.Q37E, l.Q38E, l.Q39E, l.Q40E, l.Q41E, l.Q42E] AS elapsed_ms,
  [l.TIPI1, l.TIPI2, l.TIPI3, l.TIPI4, l.TIPI5, l.TIPI6, l.TIPI7, l.TIPI8, l.TIPI9, l.TIPI10] AS tipi,
  l.country, l.source, l.introelapse, l.testelapse, l.surveyelapse, l.education, l.urban, l.gender, l.engnat, l.age, l.screensize, l.uniquenetworklocation, l.hand, l.religion, l.orientation, l.race, l.voted, l.married, l.familysize, l.major, l.client_version,
  CAST(v.versions AS BIGINT) AS versions
FROM latest_rows l JOIN versions v ON v.response_id = l.response_id
