-- Targets of registered municipalities and trusted doses in one list, to be summed at any grain.
-- uses: trusted_records
SELECT mun_code, state_id, ano, vaccine, age_band, 0 AS doses, t.population, true AS is_target
FROM target_populations t JOIN municipalities USING (mun_code)
UNION ALL
SELECT mun_code, state_id, ano, vaccine, age_band, doses, NULL, false FROM trusted_records
