-- uses: month_rows
SELECT mun_code, ano, mes, doses,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       if(doses > q3, 'high', 'low') AS direction
FROM (
  SELECT *, quantile_cont(doses, 0.25) OVER series AS q1,
         quantile_cont(doses, 0.75) OVER series AS q3
  FROM month_rows
  WINDOW series AS (PARTITION BY mun_code)
)
WHERE doses < lower_fence OR doses > upper_fence
