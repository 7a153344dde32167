WITH $past_screens
SELECT as_of, ticker, screen_year, price, pe, intrinsic_value, margin_of_safety, preconditions,
       test_points
FROM scored
