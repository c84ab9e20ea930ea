-- uses: described_rows
SELECT mun_code, ano, nullif(mun_name, '') AS mun_name, doses, population, coverage
FROM described_rows
