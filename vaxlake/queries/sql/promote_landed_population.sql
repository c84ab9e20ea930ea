-- uses: checked_responses, spellings
SELECT *,
       CASE WHEN mun_code IS NULL THEN 'unknown_code'
            WHEN row_number() OVER (
              PARTITION BY mun_code, ano ORDER BY response_id DESC, row_no DESC) > 1 THEN 'replaced'
            WHEN population IS NULL THEN 'no_value'
            ELSE 'ok' END AS verdict
FROM (
  SELECT response_id, pos::INT AS row_no, ano, nullif(item ->> 'code', '') AS code,
         nullif(item ->> 'name', '') AS name, mun_code,
         CASE WHEN regexp_full_match(item ->> 'value', '[0-9]{1,18}')
              THEN (item ->> 'value')::BIGINT END AS population
  FROM (
    SELECT response_id, ano, unnest(range(len(objects))) AS pos, unnest(objects) AS item
    FROM checked_responses
    WHERE outcome = 'ok'
  )
  LEFT JOIN spellings ON spelling =
    regexp_extract(item ->> 'code', '(?s)^[\t-\r\x85\pZ]*(.*?)(\.0)?[\t-\r\x85\pZ]*$', 1)
  WHERE pos > 0
)
