WITH $current_screen
SELECT ticker, preconditions, COLUMNS('^test') FROM scored
