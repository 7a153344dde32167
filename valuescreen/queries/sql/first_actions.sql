WITH $current_screen
SELECT ticker, first_action_year FROM record
