-- The register with unusable indicators set to null.
SELECT mun_code, mun_name, state_id, population AS inhabitants,
       CASE WHEN isfinite(income) THEN income END AS income,
       CASE WHEN isfinite(hdi) THEN hdi END AS hdi,
       CASE WHEN isfinite(urban_share) THEN urban_share END AS urban_share
FROM municipalities
