-- The register with each missing indicator filled by the state's or the country's median.
-- uses: finite_register
SELECT mun_code, state_id, inhabitants AS population,
       coalesce(r.income, median(r.income) OVER state, median(r.income) OVER ()) AS income,
       coalesce(r.hdi, median(r.hdi) OVER state, median(r.hdi) OVER ()) AS hdi,
       coalesce(r.urban_share, median(r.urban_share) OVER state, median(r.urban_share) OVER ())
         AS urban_share,
       r.income IS NULL AS income_imputed,
       r.hdi IS NULL AS hdi_imputed,
       r.urban_share IS NULL AS urban_share_imputed
FROM finite_register r
WINDOW state AS (PARTITION BY state_id)
