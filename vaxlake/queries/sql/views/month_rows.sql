-- All twelve months of every coverage row, with the month's doses.
-- uses: coverage_rows, trusted_records
SELECT c.mun_code, c.ano, c.mes::INT AS mes, c.population,
       coalesce(sum(t.doses), 0)::BIGINT AS doses
FROM (SELECT mun_code, ano, population, unnest(range(1, 13)) AS mes FROM coverage_rows) c
LEFT JOIN trusted_records t ON t.mun_code = c.mun_code AND t.ano = c.ano AND t.mes = c.mes
GROUP BY c.mun_code, c.ano, c.mes, c.population
