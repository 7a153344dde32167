SELECT DISTINCT quote_id, snapshot_id, ticker,
       epoch_us(s.fetched_at) - epoch_us(q.fetched_at) AS lag_micros,
       current_price, debt_to_equity, eps_past_5y, lt_debt_eq
FROM stock_quotes q JOIN screener_snapshots s USING (ticker)
WHERE s.fetched_at BETWEEN q.fetched_at AND q.fetched_at + INTERVAL 300 SECOND
