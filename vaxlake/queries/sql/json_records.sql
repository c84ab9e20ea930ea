-- uses: checked_responses
SELECT response_id, pos::INT AS pos, field_pos::INT AS field_pos, ano, pos = 0 AS is_label,
       field_name, json_extract_string(item, '$."' || field_name || '"') AS value
FROM (
  SELECT *, unnest(range(len(fields))) AS field_pos, unnest(fields) AS field_name
  FROM (
    SELECT response_id, ano, fields, unnest(range(len(objects))) AS pos, unnest(objects) AS item
    FROM checked_responses
    WHERE problem IS NULL
  )
)
