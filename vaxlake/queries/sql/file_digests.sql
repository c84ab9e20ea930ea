SELECT *, count(*) OVER copies AS n_copies, min(url) OVER copies AS first_url
FROM (
  SELECT url, octet_length(payload) AS size, sha256(payload) AS sha256
  FROM remote_files
  WHERE status < 400 AND payload IS NOT NULL
)
WINDOW copies AS (PARTITION BY sha256)
