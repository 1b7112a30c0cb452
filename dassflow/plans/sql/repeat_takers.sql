WITH takings AS (
  SELECT DISTINCT response_id, loaded_at, country, gender, engnat, race, hand,
    [Q1A, Q2A, Q3A, Q4A, Q5A, Q6A, Q7A, Q8A, Q9A, Q10A, Q11A, Q12A, Q13A, Q14A, Q15A, Q16A, Q17A, Q18A, Q19A, Q20A, Q21A,
     Q22A, Q23A, Q24A, Q25A, Q26A, Q27A, Q28A, Q29A, Q30A, Q31A, Q32A, Q33A, Q34A, Q35A, Q36A, Q37A, Q38A, Q39A, Q40A, Q41A, Q42A] AS answers
  FROM responses
),
pairs AS (
  SELECT a.response_id AS first_id, a.loaded_at AS first_loaded_at, b.response_id AS second_id, b.loaded_at AS second_loaded_at,
    CAST(len(list_filter(range(1, 43), lambda i: a.answers[i] IS DISTINCT FROM b.answers[i])) AS INTEGER) AS n_different
  FROM takings a JOIN takings b
    ON a.country IS NOT DISTINCT FROM b.country AND a.gender IS NOT DISTINCT FROM b.gender
   AND a.engnat IS NOT DISTINCT FROM b.engnat AND a.race IS NOT DISTINCT FROM b.race AND a.hand IS NOT DISTINCT FROM b.hand
  WHERE b.loaded_at <= a.loaded_at + INTERVAL 90 DAY
    AND (a.loaded_at < b.loaded_at OR (a.loaded_at = b.loaded_at AND a.response_id < b.response_id))
)
SELECT * FROM pairs WHERE n_different <= 5
