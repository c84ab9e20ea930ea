-- uses: coverage_rows
SELECT mun_code, ano, state_id, doses, population, coverage FROM coverage_rows
