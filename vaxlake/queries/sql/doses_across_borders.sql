-- uses: trusted_records
SELECT *, doses / sum(doses) OVER (PARTITION BY ano, home_code) AS share
FROM (
  SELECT ano, t.mun_code AS home_code, f.mun_code AS site_code, sum(doses)::BIGINT AS doses
  FROM trusted_records t LEFT JOIN facilities f USING (facility_id)
  WHERE t.doses > 0
  GROUP BY ALL
)
