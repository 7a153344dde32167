WITH $current_screen
SELECT ticker, coalesce(market_cap / 1e9, 0) AS market_cap_bn, coalesce(price_to_book, 0) AS pb,
       coalesce(dividend_yield * 100, 0) AS dividend_yield_pct,
       coalesce(payout_ratio * 100, 0) AS payout_ratio_pct,
       coalesce(return_on_equity * 100, 0) AS roe_pct, coalesce(current_ratio, 0) AS current_ratio,
       coalesce(debt_to_equity / 100, 0) AS total_debt_equity, current_price AS price
FROM last_quote WHERE ticker IN (SELECT ticker FROM scored)
