-- uses: estimates
SELECT * FROM estimates
