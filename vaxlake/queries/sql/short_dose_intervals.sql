-- uses: trusted_records
WITH earliest AS (
  SELECT * FROM trusted_records JOIN vaccines USING (vaccine)
  WHERE doses > 0 AND patient_id IS NOT NULL AND applied_on IS NOT NULL
    AND min_gap_days IS NOT NULL AND dose_no BETWEEN 1 AND series_doses
  QUALIFY row_number() OVER (
    PARTITION BY patient_id, vaccine, dose_no ORDER BY applied_on, record_id
  ) = 1
)
SELECT b.state_id, b.ano, b.vaccine, count(*) AS n_intervals,
       count(*) FILTER (b.applied_on - a.applied_on < b.min_gap_days) AS n_too_soon,
       n_too_soon / n_intervals AS share_too_soon
FROM earliest a
JOIN earliest b
  ON a.patient_id = b.patient_id AND a.vaccine = b.vaccine AND a.dose_no + 1 = b.dose_no
GROUP BY b.state_id, b.ano, b.vaccine
