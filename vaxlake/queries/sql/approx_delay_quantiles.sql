-- uses: trusted_records
SELECT state_id, ano, n, delays[(50 * n + 99) // 100] AS p50, delays[(90 * n + 99) // 100] AS p90,
       delays[(99 * n + 99) // 100] AS p99
FROM (
  SELECT state_id, ano, count(*) AS n, list(delay::INT ORDER BY delay) AS delays
  FROM trusted_records
  WHERE delay >= 0
  GROUP BY state_id, ano
)
