-- uses: assessed_rows
SELECT DISTINCT record_id, revision, mun_raw, mun_code,
       CASE WHEN problem = 'missing_code' THEN 'missing'
            WHEN cleaned = mun_code THEN 'exact'
            WHEN mun_code IS NOT NULL THEN 'prefix'
            WHEN regexp_full_match(cleaned, '[0-9]{6}')
             AND cleaned IN (SELECT left(m.mun_code, 6) FROM municipalities m) THEN 'ambiguous'
            ELSE 'unknown' END AS code_status
FROM assessed_rows
