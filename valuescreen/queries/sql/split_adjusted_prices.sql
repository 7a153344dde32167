WITH $adjusted
SELECT quote_id, ticker, fetched_at, split_factor, adjusted_price,
       trailing_eps / split_factor AS adjusted_eps
FROM adjusted
