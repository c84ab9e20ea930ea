-- uses: coverage_rows
SELECT mun_code, ano, state_id, coverage, dose_gap, (row_number() OVER urgency)::INT AS priority,
       (sum(dose_gap) OVER urgency)::BIGINT AS cumulative_gap
FROM coverage_rows
WHERE coverage < 0.9
WINDOW urgency AS (PARTITION BY ano, state_id ORDER BY coverage, dose_gap DESC, mun_code)
