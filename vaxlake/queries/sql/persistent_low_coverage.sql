-- uses: coverage_rows
SELECT mun_code, min(ano) AS first_year, max(ano) AS last_year, count(*)::INT AS n_years,
       min(coverage) AS min_coverage, sum(dose_gap)::BIGINT AS dose_gap
FROM (
  SELECT *, ano - row_number() OVER (PARTITION BY mun_code ORDER BY ano) AS run
  FROM coverage_rows
  WHERE coverage < 0.9
)
GROUP BY mun_code, run
HAVING count(*) >= 3
