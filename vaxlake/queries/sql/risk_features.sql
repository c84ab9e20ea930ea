-- uses: described_rows
SELECT c.mun_code, c.ano, c.coverage, earlier.coverage AS previous_coverage, c.population,
       c.income, c.hdi, c.urban_share, (later.coverage < 0.9)::INT AS label
FROM described_rows c
LEFT JOIN coverage_rows earlier ON earlier.mun_code = c.mun_code AND earlier.ano = c.ano - 1
LEFT JOIN coverage_rows later ON later.mun_code = c.mun_code AND later.ano = c.ano + 1
WHERE c.coverage IS NOT NULL
