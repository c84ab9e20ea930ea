-- Every cleaned text that stands for exactly one registered municipality.
SELECT mun_code AS spelling, mun_code, state_id FROM municipalities
UNION ALL
SELECT left(mun_code, 6), min(mun_code), min(state_id)
FROM municipalities
WHERE regexp_matches(mun_code, '^[0-9]{6}')
  AND left(mun_code, 6) NOT IN (SELECT mun_code FROM municipalities)
GROUP BY left(mun_code, 6)
HAVING count(*) = 1
