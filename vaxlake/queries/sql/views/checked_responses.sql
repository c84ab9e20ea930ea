-- Each population response with its objects, its fields and its outcome.
SELECT *,
       coalesce(problem, CASE WHEN response_id = newest THEN 'ok' ELSE 'superseded' END) AS outcome
FROM (
  SELECT *, max(response_id) FILTER (problem IS NULL) OVER (PARTITION BY ano, batch_id) AS newest
  FROM (
    SELECT *, json_keys(objects[1]) AS fields,
           CASE WHEN status IS NULL OR status >= 400 THEN 'fetch_failed'
                WHEN json_type(document) IS DISTINCT FROM 'ARRAY'
                  OR len([item FOR item IN objects IF json_type(item) = 'OBJECT']) < len(objects)
                THEN 'malformed'
                WHEN len(objects) = 0 THEN 'empty'
                WHEN NOT list_has_all(
                  json_keys(objects[1]), flatten([json_keys(item) FOR item IN objects])
                ) THEN 'extra_key'
           END AS problem
    FROM (
      SELECT *, json_extract(document, '$[*]') AS objects
      FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM population_responses
      )
    )
  )
)
