WITH readable AS (SELECT url, html FROM portal_pages WHERE status < 400 AND html IS NOT NULL),
lists AS (
  SELECT dataset,
         regexp_extract_all(html, 'href="(/dataset/[^"/]+/resource/[a-f0-9-]+)"', 1) AS hrefs
  FROM catalog_responses JOIN readable ON url = 'https://portal.example/dataset/' || dataset
),
links AS (
  SELECT dataset, href, min(pos)::INT AS link_pos, count(*)::INT AS n_mentions,
         'https://portal.example' || href AS resource_url
  FROM (SELECT dataset, unnest(hrefs) AS href, unnest(range(len(hrefs))) AS pos FROM lists)
  GROUP BY dataset, href
)
SELECT *, resource_url IN (SELECT url FROM readable) AS available FROM links
