-- uses: checked_responses
SELECT ano, nullif(item ->> 'code', '') AS code, nullif(item ->> 'name', '') AS name,
       nullif(item ->> 'value', '') AS value
FROM (
  SELECT ano, unnest(arg_max(objects, response_id)) AS item
  FROM checked_responses
  WHERE problem IS NULL AND (ano = 2024 OR fetched_at < TIMESTAMP '2026-01-01')
  GROUP BY ano, batch_id
)
