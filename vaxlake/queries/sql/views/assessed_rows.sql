-- Every row of the feed with its municipality and the first rule that it breaks.
-- uses: spellings
SELECT d.*, s.mun_code, s.state_id,
       CAST(d.received_at AS DATE) - d.applied_on AS delay,
       CASE WHEN coalesce(d.cleaned, '') = '' THEN 'missing_code'
            WHEN s.mun_code IS NULL THEN 'unknown_code'
            WHEN d.doses IS NULL OR d.doses < 0 THEN 'bad_doses'
            WHEN d.ano IS NULL OR d.mes IS NULL OR d.mes NOT BETWEEN 1 AND 12 THEN 'bad_period'
       END AS problem
FROM (
  SELECT *,
         regexp_extract(mun_raw, '(?s)^[\t-\r\x85\pZ]*(.*?)(\.0)?[\t-\r\x85\pZ]*$', 1) AS cleaned
  FROM dose_records
) d
LEFT JOIN spellings s ON s.spelling = d.cleaned
