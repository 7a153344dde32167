$current_screen,
$listed,
market AS (SELECT * EXCLUDE (as_of, screen_year) FROM scored SEMI JOIN listed USING (ticker))
