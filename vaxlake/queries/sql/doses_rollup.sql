-- uses: trusted_records
SELECT ano, grouping(state_id, vaccine, age_band)::INT AS rolled_up, state_id, vaccine, age_band,
       sum(doses)::BIGINT AS doses, count(DISTINCT mun_code) AS n_municipalities
FROM trusted_records
GROUP BY ano, CUBE (state_id, vaccine, age_band)
