-- uses: assessed_rows
SELECT received_at::DATE - days_back::INT AS window_start, state_id, count(*) AS n_rows,
       count(*) FILTER (delay > 30) AS n_late
FROM (SELECT received_at, state_id, delay, unnest(range(7)) AS days_back FROM assessed_rows)
GROUP BY ALL
