WITH $current_screen
SELECT ticker, fetched_at::DATE AS alert_day, quote_id, fetched_at, current_price, max_entry_price
FROM stock_quotes JOIN scored USING (ticker)
WHERE current_price > 0 AND current_price <= max_entry_price
QUALIFY row_number() OVER (PARTITION BY ticker, alert_day ORDER BY fetched_at, quote_id) = 1
