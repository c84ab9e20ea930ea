-- One row per resource of a usable catalog response.
-- uses: routed_catalogs
SELECT dataset, pos::INT AS pos, item ->> 'name' AS name, item ->> 'format' AS format,
       item ->> 'url' AS url
FROM (
  SELECT dataset, unnest(range(len(resources))) AS pos, unnest(resources) AS item
  FROM routed_catalogs
)
