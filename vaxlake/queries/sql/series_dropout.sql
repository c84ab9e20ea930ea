-- uses: trusted_records
WITH given AS (
  SELECT *, bool_or(dose_no = series_doses) OVER (PARTITION BY patient_id, vaccine) AS completed
  FROM trusted_records JOIN vaccines USING (vaccine)
  WHERE doses > 0 AND patient_id IS NOT NULL AND series_doses > 1
),
starts AS (
  SELECT * FROM given
  WHERE dose_no = 1
  QUALIFY row_number() OVER (PARTITION BY patient_id, vaccine ORDER BY ano, mes, record_id) = 1
)
SELECT state_id, ano, vaccine, count(*) AS n_started, count(*) FILTER (completed) AS n_completed,
       count(*) FILTER (NOT completed) / count(*) AS dropout
FROM starts
GROUP BY ALL
