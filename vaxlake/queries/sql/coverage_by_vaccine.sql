-- uses: coverage_facts
SELECT *, CASE WHEN population > 0 THEN doses / population END AS coverage,
       CASE WHEN population > 0 THEN 10 * doses >= 9 * population END AS reaches_target
FROM (
  SELECT mun_code, ano, vaccine, sum(doses)::BIGINT AS doses, sum(population)::BIGINT AS population
  FROM coverage_facts
  GROUP BY mun_code, ano, vaccine
  HAVING bool_or(is_target)
)
