-- uses: coverage_rows
SELECT ano,
       CASE grouping(macro_region, c.state_id)
         WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'country' END AS area_level,
       macro_region, c.state_id, sum(doses)::BIGINT AS doses,
       sum(c.population)::BIGINT AS population, sum(doses) / sum(c.population) AS coverage,
       count(*) AS n_municipalities, avg(if(c.coverage >= 0.9, 1, 0)) AS share_reaching
FROM coverage_rows c JOIN municipalities USING (mun_code)
WHERE c.coverage IS NOT NULL
GROUP BY ano, ROLLUP (macro_region, c.state_id)
