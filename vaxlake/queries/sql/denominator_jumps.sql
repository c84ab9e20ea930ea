-- uses: estimates
WITH yearly AS (
  SELECT 'target' AS series, mun_code, ano, sum(population)::BIGINT AS population
  FROM target_populations GROUP BY mun_code, ano
  UNION ALL
  SELECT 'estimate', mun_code, ano, population FROM estimates
)
SELECT b.series, b.mun_code, b.ano, a.population AS previous_population, b.population,
       b.population / a.population AS ratio
FROM yearly a JOIN yearly b ON a.series = b.series AND a.mun_code = b.mun_code AND a.ano = b.ano - 1
WHERE a.population > 0 AND 4 * abs(b.population - a.population) > a.population
