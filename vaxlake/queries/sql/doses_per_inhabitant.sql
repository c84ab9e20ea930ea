-- uses: trusted_records, estimates
SELECT d.mun_code, d.ano, d.doses, e.ano AS estimate_year, e.population,
       1000 * d.doses::DOUBLE / e.population AS doses_per_1000
FROM (SELECT mun_code, ano, sum(doses)::BIGINT AS doses FROM trusted_records GROUP BY ALL) d
ASOF LEFT JOIN (SELECT * FROM estimates WHERE population > 0) e
  ON d.mun_code = e.mun_code AND d.ano >= e.ano
