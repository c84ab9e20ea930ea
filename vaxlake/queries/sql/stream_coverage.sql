-- uses: coverage_rows
SELECT mun_code, ano, doses, population, coverage FROM coverage_rows
