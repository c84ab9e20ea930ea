-- uses: coverage_rows
SELECT b.ano, bin::INT AS bin, count(mun_code) AS n_municipalities,
       coalesce(sum(population), 0)::BIGINT AS population
FROM (SELECT ano, unnest(range(-1, 16)) AS bin FROM (SELECT DISTINCT ano FROM coverage_rows)) b
LEFT JOIN coverage_rows c
  ON c.ano = b.ano AND bin = if(coverage IS NULL, -1, least(10 * doses // population, 15))
GROUP BY b.ano, bin
