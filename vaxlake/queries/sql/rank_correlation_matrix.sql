-- uses: described_rows
WITH observations AS (
  SELECT mun_code, ano, unnest(['coverage', 'hdi', 'income', 'inhabitants', 'urban_share']) AS name,
         unnest([coverage, hdi, income, inhabitants, urban_share]) AS value
  FROM described_rows
),
pairs AS (
  SELECT a.ano, a.name AS variable_a, b.name AS variable_b,
         if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
  FROM observations a
  JOIN observations b ON a.mun_code = b.mun_code AND a.ano = b.ano AND a.name < b.name
),
ranked AS (
  SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
         (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
  FROM pairs
  WINDOW by_x AS (PARTITION BY ano, variable_a, variable_b ORDER BY x NULLS LAST),
         by_y AS (PARTITION BY ano, variable_a, variable_b ORDER BY y NULLS LAST)
)
SELECT ano, variable_a, variable_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN corr(rank_x, rank_y) FILTER (x IS NOT NULL) END AS rho
FROM ranked
GROUP BY ano, variable_a, variable_b
