WITH $market
SELECT ticker,
       row_number() OVER (ORDER BY test_points DESC, margin_of_safety DESC, ticker) AS place,
       company, sector, price, max_entry_price, price / max_entry_price AS entry_ratio,
       margin_of_safety, test_points
FROM market WHERE preconditions AND price > 0 AND price <= max_entry_price
