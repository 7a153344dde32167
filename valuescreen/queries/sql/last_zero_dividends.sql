WITH $current_screen
SELECT ticker, last_zero_year FROM record
