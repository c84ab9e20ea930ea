-- uses: coverage_facts
WITH cells AS (
  SELECT mun_code, ano, vaccine, age_band, sum(doses)::BIGINT AS doses,
         sum(population)::BIGINT AS population
  FROM coverage_facts
  GROUP BY ALL
),
short AS (
  SELECT *, doses / population AS coverage, (9 * population + 9) // 10 - doses AS dose_gap
  FROM cells
  WHERE population > 0 AND 10 * doses < 9 * population
)
SELECT mun_code, ano, (row_number() OVER urgency)::INT AS priority,
       vaccine, age_band, doses, population, coverage, dose_gap
FROM short
WINDOW urgency AS (PARTITION BY mun_code, ano ORDER BY coverage, dose_gap DESC, vaccine, age_band)
QUALIFY priority <= 3
