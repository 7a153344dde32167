WITH $three_years
SELECT ticker, run.screen_year, run.eps_0, run.intrinsic_value, run.margin_of_safety,
       run.test_points, newest.screen_year AS current_year, newest.test_points AS current_points
FROM yearly run JOIN yearly newest USING (ticker)
WHERE newest.screen_year = 2023
