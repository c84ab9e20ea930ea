-- The highest revision of every record, once.
-- uses: assessed_rows
SELECT * FROM assessed_rows
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revision DESC) = 1
