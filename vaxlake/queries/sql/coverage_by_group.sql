-- uses: coverage_facts
SELECT state_id, ano, age_band, count(*) AS n_cells, count(*) FILTER (due > 0) AS n_valid,
       sum(if(due > 0, given, 0))::BIGINT AS doses,
       sum(if(due > 0, due, 0))::BIGINT AS population,
       sum(given) FILTER (due > 0) / sum(due) FILTER (due > 0) AS coverage
FROM (
  SELECT state_id, ano, age_band, sum(doses) AS given, sum(population) AS due
  FROM coverage_facts
  GROUP BY mun_code, state_id, ano, age_band
  HAVING bool_or(is_target)
)
GROUP BY state_id, ano, age_band
