WITH frequencies AS (
  SELECT column_name, value, count(*) AS n,
         column_name IN ('mun_raw', 'vaccine', 'age_band', 'sex', 'lot', 'notes') AS is_text
  FROM (SELECT COLUMNS(*)::VARCHAR FROM dose_records)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name, value
)
SELECT column_name, sum(n)::BIGINT AS n_rows,
       sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
       count(value) AS n_distinct,
       max(if(value IS NULL, 0, n)) AS top_count,
       (sum(if(regexp_full_match(value, '[\t-\r\x85\pZ]*'), n, 0)) FILTER (is_text))::BIGINT
         AS n_blank,
       (max(length(value)) FILTER (is_text))::INT AS max_length
FROM frequencies
GROUP BY column_name
