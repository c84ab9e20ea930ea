-- uses: coverage_rows, assessed_rows
WITH known_early AS (
  SELECT * FROM assessed_rows
  WHERE received_at < TIMESTAMP '2026-01-01'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revision DESC) = 1 AND problem IS NULL
),
published AS (SELECT mun_code, ano, sum(doses)::BIGINT AS early FROM known_early GROUP BY ALL)
SELECT mun_code, ano, coalesce(early, 0) AS doses_before, doses AS doses_after,
       CASE WHEN population > 0 THEN coalesce(early, 0) / population END AS coverage_before,
       coverage AS coverage_after
FROM coverage_rows LEFT JOIN published USING (mun_code, ano)
WHERE coalesce(early, 0) <> doses
