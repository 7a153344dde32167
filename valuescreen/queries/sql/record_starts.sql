WITH $current_screen
SELECT ticker, dividends_since FROM record
