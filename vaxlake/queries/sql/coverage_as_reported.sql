-- uses: coverage_rows, assessed_rows
WITH cut_offs AS (SELECT DISTINCT last_day(received_at) AS as_of FROM dose_records),
known AS (
  SELECT as_of, mun_code, ano, doses FROM cut_offs JOIN assessed_rows ON received_at::DATE <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, record_id ORDER BY revision DESC) = 1
    AND problem IS NULL
),
applied AS (SELECT as_of, mun_code, ano, sum(doses) AS known_doses FROM known GROUP BY ALL),
figures AS (
  SELECT state_id, ano, as_of, coalesce(sum(known_doses), 0)::BIGINT AS doses,
         sum(population)::BIGINT AS population
  FROM coverage_rows JOIN cut_offs ON year(as_of) >= ano
  LEFT JOIN applied USING (as_of, mun_code, ano)
  WHERE population > 0
  GROUP BY ALL
)
SELECT *, doses / population AS coverage,
       doses / nullif(arg_max(doses, as_of) OVER (PARTITION BY state_id, ano), 0) AS share_of_latest
FROM figures
