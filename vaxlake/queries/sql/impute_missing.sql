-- uses: filled_register
SELECT * FROM filled_register
