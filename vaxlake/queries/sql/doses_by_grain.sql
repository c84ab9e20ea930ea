-- uses: trusted_records
SELECT mun_code, ano, mes, vaccine, age_band, sum(doses)::BIGINT AS doses, count(*) AS n_records
FROM trusted_records
GROUP BY ALL
