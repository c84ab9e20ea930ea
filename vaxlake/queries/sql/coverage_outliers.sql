-- uses: coverage_rows
SELECT mun_code, ano, state_id, coverage,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       coverage < lower_fence - 1e-9 OR coverage > upper_fence + 1e-9 AS is_outlier
FROM (
  SELECT *, quantile_cont(coverage, 0.25) OVER peers AS q1,
         quantile_cont(coverage, 0.75) OVER peers AS q3
  FROM coverage_rows
  WHERE coverage IS NOT NULL
  WINDOW peers AS (PARTITION BY ano, state_id)
)
