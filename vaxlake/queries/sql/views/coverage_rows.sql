-- Coverage per municipality and year, with the doses lacking to 90%.
-- uses: coverage_facts
SELECT *,
       CASE WHEN population > 0 THEN doses / population END AS coverage,
       (9 * population + 9) // 10 - doses AS dose_gap
FROM (
  SELECT mun_code, ano, state_id, sum(doses)::BIGINT AS doses, sum(population)::BIGINT AS population
  FROM coverage_facts
  GROUP BY mun_code, ano, state_id
  HAVING bool_or(is_target)
)
