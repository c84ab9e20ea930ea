-- uses: described_rows
SELECT ano, feature, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (
  SELECT ano, feature, if(value IS NULL, NULL, coverage) AS x,
         if(coverage IS NULL, NULL, value) AS y
  FROM (
    SELECT ano, coverage, unnest(['income', 'hdi', 'urban_share', 'inhabitants']) AS feature,
           unnest([income, hdi, urban_share, inhabitants]) AS value
    FROM described_rows
  )
)
GROUP BY ano, feature
