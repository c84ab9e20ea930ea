-- uses: current_records
SELECT record_id, revision, problem,
       if(mun_code IS NOT NULL, 0, 1) + if(doses >= 0, 0, 1)
         + if(ano IS NOT NULL AND mes BETWEEN 1 AND 12, 0, 1) AS n_problems
FROM current_records
