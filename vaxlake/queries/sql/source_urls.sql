SELECT request_id, year AS ano, dataset,
       'https://portal.example/api/3/action/package_show?id='
         || replace(url_encode(dataset), '%20', '+') AS catalog_url,
       'https://portal.example/dataset/' || dataset AS page_url,
       'https://stats.example/values/t/6579/n6/all/v/9324/p/' || year AS population_url
FROM (
  SELECT request_id, coalesce(ano, 2024) AS year,
         coalesce(nullif(dataset_slug, ''), 'doses-aplicadas-' || coalesce(ano, 2024)) AS dataset
  FROM ingest_requests
)
