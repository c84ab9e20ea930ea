-- The current records that break no rule, with the vaccine in standard form.
-- uses: current_records
SELECT * REPLACE (
  nullif(upper(regexp_replace(vaccine, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
    AS vaccine
)
FROM current_records
WHERE problem IS NULL
