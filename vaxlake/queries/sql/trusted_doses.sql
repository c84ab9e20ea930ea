-- uses: trusted_records
SELECT record_id, revision, mun_code, ano, mes, vaccine, age_band, doses FROM trusted_records
