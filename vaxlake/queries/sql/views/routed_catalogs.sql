-- Each catalog response with its route and, if usable, its list of resources.
SELECT dataset, ano, route, CASE WHEN route = 'api' THEN resources END AS resources
FROM (
  SELECT *,
         CASE WHEN status >= 400 THEN 'fallback'
              WHEN status < 400
               AND json_extract(document, '$.success')::VARCHAR = 'true'
               AND json_type(document, '$.result.resources') = 'ARRAY'
               AND len([item FOR item IN resources IF json_type(item) = 'OBJECT']) = len(resources)
              THEN 'api'
              ELSE 'error' END AS route
  FROM (
    SELECT *, json_extract(document, '$.result.resources[*]') AS resources
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM catalog_responses)
  )
)
