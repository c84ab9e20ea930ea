-- uses: checked_responses
SELECT response_id, ano, outcome,
       CASE WHEN outcome = 'ok' THEN len(objects) - 1 END AS n_records,
       CASE WHEN outcome = 'ok' THEN array_to_string(fields, ',') END AS header
FROM checked_responses
