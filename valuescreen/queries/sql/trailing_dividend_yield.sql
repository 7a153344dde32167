WITH $adjusted
SELECT quote_id, q.ticker, count(dividend) AS payment_count,
       coalesce(sum(dividend), 0) AS dividends_paid, dividends_paid / adjusted_price AS paid_yield,
       dividend_yield AS quoted_yield
FROM adjusted q
LEFT JOIN payments p ON p.ticker = q.ticker AND fetched_at::DATE - action_date BETWEEN 0 AND 364
GROUP BY quote_id, q.ticker, adjusted_price, dividend_yield
