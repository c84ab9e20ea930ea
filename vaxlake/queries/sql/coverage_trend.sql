-- uses: coverage_rows
SELECT c.mun_code, count(*)::INT AS n_years, max(c.ano) AS last_year,
       arg_max(c.coverage, c.ano) AS last_coverage,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN abs(regr_slope(c.coverage, c.ano)) < 1e-9 THEN 0
            ELSE regr_slope(c.coverage, c.ano) END AS slope,
       (count(*) FILTER (c.coverage < p.coverage))::INT AS n_falls
FROM coverage_rows c LEFT JOIN coverage_rows p ON p.mun_code = c.mun_code AND p.ano = c.ano - 1
WHERE c.coverage IS NOT NULL
GROUP BY c.mun_code
