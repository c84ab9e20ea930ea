-- uses: current_records
SELECT facility_id, facility_name, count(*) AS n_records,
       count(*) FILTER (revision > 1) AS n_corrected,
       count(problem) AS n_rejected,
       count(problem) / count(*) AS rejected_share,
       median(delay::DOUBLE) FILTER (delay >= 0) AS median_delay
FROM current_records LEFT JOIN facilities USING (facility_id)
GROUP BY facility_id, facility_name
