-- uses: coverage_rows
WITH RECURSIVE low AS (SELECT * FROM coverage_rows WHERE coverage < 0.9),
listed AS (SELECT mun_code AS a, unnest(neighbours) AS b FROM municipalities),
borders AS (SELECT a, b FROM listed UNION SELECT b, a FROM listed),
reach AS (
  SELECT ano, mun_code, mun_code AS reached FROM low
  UNION
  SELECT r.ano, r.mun_code, b
  FROM reach r JOIN borders ON a = reached JOIN low ON low.ano = r.ano AND low.mun_code = b
)
SELECT r.mun_code, r.ano, min(reached) AS pocket, count(*) AS n_municipalities,
       sum(doses) / sum(population) AS pocket_coverage
FROM reach r JOIN low ON low.ano = r.ano AND low.mun_code = reached
GROUP BY r.mun_code, r.ano
