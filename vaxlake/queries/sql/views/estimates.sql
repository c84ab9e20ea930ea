-- The last estimate of inhabitants for each municipality and year.
-- uses: checked_responses, spellings
SELECT mun_code, ano,
       CASE WHEN regexp_full_match(item ->> 'value', '[0-9]{1,18}')
            THEN (item ->> 'value')::BIGINT END AS population,
       response_id
FROM (
  SELECT response_id, ano, unnest(range(len(objects))) AS pos, unnest(objects) AS item
  FROM checked_responses
  WHERE outcome = 'ok'
)
JOIN spellings ON spelling =
  regexp_extract(item ->> 'code', '(?s)^[\t-\r\x85\pZ]*(.*?)(\.0)?[\t-\r\x85\pZ]*$', 1)
WHERE pos > 0
QUALIFY row_number() OVER (PARTITION BY mun_code, ano ORDER BY response_id DESC, pos DESC) = 1
