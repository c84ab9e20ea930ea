-- uses: assessed_rows
SELECT mun_raw, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS n_unresolved
FROM assessed_rows
WHERE mun_code IS NULL AND mun_raw IS NOT NULL
GROUP BY mun_raw
QUALIFY 100 * n_rows >= n_unresolved
