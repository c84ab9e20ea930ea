-- uses: trusted_records
WITH calendar AS (
  SELECT mun_code, number, make_date(2020 + number // 12, number % 12 + 1, 1) AS first_day
  FROM (SELECT mun_code, unnest(range(72)) AS number FROM municipalities)
),
silent AS (
  SELECT c.*, number - row_number() OVER (PARTITION BY c.mun_code ORDER BY number) AS run
  FROM calendar c
  ANTI JOIN trusted_records t
    ON t.mun_code = c.mun_code AND t.ano = year(first_day) AND t.mes = month(first_day)
)
SELECT mun_code, min(first_day) AS first_month, max(first_day) AS last_month,
       count(*)::INT AS n_months
FROM silent
GROUP BY mun_code, run
HAVING count(*) >= 3
