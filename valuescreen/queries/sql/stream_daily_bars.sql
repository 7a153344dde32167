SELECT ticker, fetched_at::DATE AS quote_day,
       first(current_price ORDER BY fetched_at, quote_id) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price,
       last(current_price ORDER BY fetched_at, quote_id) AS close_price,
       count(DISTINCT quote_id) AS quote_count
FROM stock_quotes WHERE current_price > 0 GROUP BY ALL
