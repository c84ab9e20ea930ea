-- uses: coverage_facts
SELECT mun_code, ano, sum(doses)::BIGINT AS doses,
       if(bool_or(is_target), 'empty_target', 'no_target') AS reason
FROM coverage_facts
GROUP BY mun_code, ano
HAVING sum(doses) > 0 AND coalesce(sum(population), 0) <= 0
