WITH $current_screen
SELECT * EXCLUDE (as_of, screen_year, bad_eps_years) FROM history
