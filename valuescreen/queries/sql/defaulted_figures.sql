WITH $current_screen
SELECT ticker, coalesce(COLUMNS([
           'market_cap', 'price_to_book', 'dividend_yield', 'payout_ratio', 'return_on_equity',
           'current_ratio', 'debt_to_equity']), 0)
FROM last_quote WHERE ticker IN (SELECT ticker FROM scored)
