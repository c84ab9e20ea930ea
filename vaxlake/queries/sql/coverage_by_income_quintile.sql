-- uses: described_rows
SELECT ano, (5 * place // n + 1)::INT AS quintile, count(*) AS n_municipalities,
       min(income) AS min_income, max(income) AS max_income,
       sum(doses) / sum(population) AS coverage
FROM (
  SELECT *, row_number() OVER (PARTITION BY ano ORDER BY income, mun_code) - 1 AS place,
         count(*) OVER (PARTITION BY ano) AS n
  FROM described_rows
  WHERE coverage IS NOT NULL AND income IS NOT NULL
)
GROUP BY ALL
