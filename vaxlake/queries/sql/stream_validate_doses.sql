-- uses: assessed_rows
SELECT received_at::DATE AS received_on, coalesce(problem, 'accepted') AS verdict,
       count(DISTINCT (record_id, revision)) AS n_versions
FROM assessed_rows
GROUP BY ALL
