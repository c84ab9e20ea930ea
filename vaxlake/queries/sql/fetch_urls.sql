-- uses: listed_resources
SELECT url, n_listings, status,
       CASE WHEN status >= 400 THEN 'http_error'
            WHEN status IS NULL OR payload IS NULL THEN 'no_answer'
            ELSE 'ok' END AS outcome,
       CASE WHEN status < 400 THEN octet_length(payload) END AS size
FROM (SELECT url, count(*) AS n_listings FROM listed_resources WHERE url <> '' GROUP BY url)
LEFT JOIN remote_files USING (url)
