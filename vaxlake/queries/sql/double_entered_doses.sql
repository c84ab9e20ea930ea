-- uses: trusted_records
SELECT record_id, min(record_id) OVER same_dose AS original_id,
       count(*) OVER same_dose AS n_entries, mun_code
FROM trusted_records
WHERE doses > 0 AND patient_id IS NOT NULL AND vaccine IS NOT NULL AND dose_no IS NOT NULL
  AND applied_on IS NOT NULL
WINDOW same_dose AS (PARTITION BY patient_id, vaccine, dose_no, applied_on)
QUALIFY record_id <> original_id
