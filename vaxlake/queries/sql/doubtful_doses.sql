-- uses: trusted_records
SELECT state_id, ano, count(*) AS n_records,
       count(*) - count(vaccine_name) AS n_unlisted_vaccine,
       count(*) FILTER (dose_no < 1 OR dose_no > series_doses) AS n_outside_series,
       count(*) - count(facility_name) AS n_unlisted_facility,
       count(*) - count(applied_on) AS n_undated,
       count(*) FILTER (delay < 0) AS n_after_arrival,
       count(*) FILTER (year(applied_on) <> ano OR month(applied_on) <> mes) AS n_outside_period
FROM trusted_records LEFT JOIN vaccines USING (vaccine) LEFT JOIN facilities USING (facility_id)
GROUP BY state_id, ano
