-- uses: trusted_records
WITH firsts AS (
  SELECT * FROM trusted_records JOIN vaccines USING (vaccine)
  WHERE doses > 0 AND patient_id IS NOT NULL AND dose_no BETWEEN 1 AND series_doses
  QUALIFY row_number() OVER (
    PARTITION BY patient_id, vaccine, dose_no ORDER BY ano, mes, record_id) = 1
),
completions AS (
  SELECT * FROM firsts
  QUALIFY series_doses =
    row_number() OVER (PARTITION BY patient_id, vaccine ORDER BY ano, mes, record_id)
),
due AS (
  SELECT mun_code, ano, vaccine, sum(people)::BIGINT AS people_due
  FROM series_targets JOIN vaccines USING (vaccine) JOIN municipalities USING (mun_code)
  WHERE series_doses > 1
  GROUP BY ALL
)
SELECT mun_code, ano, vaccine, count(record_id) AS n_completed, people_due,
       CASE WHEN people_due > 0 THEN count(record_id) / people_due END AS coverage
FROM due LEFT JOIN completions USING (mun_code, ano, vaccine)
GROUP BY mun_code, ano, vaccine, people_due
