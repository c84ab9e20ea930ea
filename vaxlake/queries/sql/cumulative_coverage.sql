-- uses: month_rows
SELECT mun_code, ano, mes, doses, (sum(doses) OVER to_date)::BIGINT AS doses_to_date,
       CASE WHEN population > 0 THEN sum(doses) OVER to_date / population END AS coverage_to_date
FROM month_rows
WINDOW to_date AS (PARTITION BY mun_code, ano ORDER BY mes)
