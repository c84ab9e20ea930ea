-- uses: described_rows
SELECT mun_code, ano, coverage, mun_name, state_id, inhabitants, income, hdi, urban_share
FROM described_rows
