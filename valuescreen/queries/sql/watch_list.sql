-- Tries every whole-cent price up to the entry price.
WITH $market,
tried AS (
    SELECT ticker, company, test_points, price, eps_ttm, max_entry_price,
           current_price, price_to_book, market_cap,
           unnest(range(1, (least(max_entry_price, price) * 100)::BIGINT + 1)) / 100 AS offer
    FROM market JOIN last_quote USING (ticker)
    WHERE eps_growth_5y_pct >= 30 AND lt_debt_equity < 1 AND dividend_yield_pct > 0
      AND max_entry_price > 0 AND (preconditions AND price <= max_entry_price) IS NOT TRUE
)
SELECT ticker, company, test_points, price,
       max(offer) AS target_price, 1 - target_price / price AS needed_fall
FROM tried
WHERE offer < price AND offer <= max_entry_price
  AND round_even(offer / eps_ttm * 100, 0) / 100 < 20
  AND printf('%.2f', coalesce(price_to_book * (offer / current_price), 0))::DOUBLE < 3
  AND printf('%.2f', coalesce(market_cap * (offer / current_price), 0) / 1e9)::DOUBLE >= 10
GROUP BY ticker, company, test_points, price
