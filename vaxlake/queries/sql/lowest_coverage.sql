-- uses: described_rows
SELECT (row_number() OVER (ORDER BY coverage, dose_gap DESC, mun_code))::INT AS priority,
       mun_code, mun_name, state_id, doses, population, coverage, dose_gap
FROM described_rows
WHERE ano = 2024 AND coverage < 0.9
QUALIFY priority <= 20
