WITH $market
SELECT ticker, short_name, sector_disp, industry_disp, country, market_cap, price_to_book,
       dividend_yield, payout_ratio, trailing_eps, return_on_equity, current_ratio, debt_to_equity,
       current_price, eps_past_5y, lt_debt_eq
FROM (SELECT DISTINCT ticker FROM listed)
LEFT JOIN last_quote USING (ticker) LEFT JOIN last_snapshot USING (ticker)
