-- uses: coverage_rows, filled_register
SELECT mun_code, coverage, income, hdi,
       coalesce(if(count(DISTINCT coverage) OVER () > 1,
         (coverage - avg(coverage) OVER ()) / stddev_samp(coverage) OVER (), 0), 0) AS z_coverage,
       coalesce(if(count(DISTINCT income) OVER () > 1,
         (income - avg(income) OVER ()) / stddev_samp(income) OVER (), 0), 0) AS z_income,
       coalesce(if(count(DISTINCT hdi) OVER () > 1,
         (hdi - avg(hdi) OVER ()) / stddev_samp(hdi) OVER (), 0), 0) AS z_hdi
FROM (
  SELECT mun_code, sum(doses) / sum(population) AS coverage
  FROM coverage_rows
  WHERE population > 0
  GROUP BY mun_code
)
JOIN filled_register USING (mun_code)
