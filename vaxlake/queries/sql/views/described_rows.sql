-- Coverage with each municipality's name and indicators.
-- uses: coverage_rows, finite_register
SELECT * FROM coverage_rows JOIN finite_register USING (mun_code, state_id)
