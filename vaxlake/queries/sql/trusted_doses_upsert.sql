-- uses: assessed_rows
WITH deliveries AS (
  SELECT delivery_year, row_number() OVER (ORDER BY delivery_year) AS step
  FROM (SELECT DISTINCT year(received_at)::INT AS delivery_year FROM dose_records)
),
snapshots AS (
  SELECT step, record_id, revision, doses
  FROM deliveries JOIN assessed_rows ON year(received_at) <= delivery_year
  QUALIFY row_number() OVER (PARTITION BY step, record_id ORDER BY revision DESC) = 1
      AND problem IS NULL
),
compared AS (
  SELECT step, earlier, revision, doses
  FROM snapshots
  FULL JOIN (SELECT step + 1 AS step, record_id, revision AS earlier FROM snapshots)
    USING (step, record_id)
)
SELECT delivery_year,
       count(revision) FILTER (earlier IS NULL) AS n_inserted,
       count(*) FILTER (earlier <> revision) AS n_updated,
       count(earlier) FILTER (revision IS NULL) AS n_deleted,
       count(revision) AS n_rows,
       coalesce(sum(doses), 0)::BIGINT AS doses
FROM deliveries LEFT JOIN compared USING (step)
GROUP BY delivery_year
