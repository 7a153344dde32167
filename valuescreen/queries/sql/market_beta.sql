WITH closes AS (
    SELECT ticker, date_trunc('month', fetched_at) AS month_start,
           last(market_cap ORDER BY fetched_at, quote_id) AS market_cap
    FROM stock_quotes WHERE stock_quotes.market_cap > 0 GROUP BY ALL
),
changes AS (
    SELECT a.ticker, ln(b.market_cap / a.market_cap) AS change,
           avg(change) OVER (PARTITION BY b.month_start) AS market
    FROM closes a
    JOIN closes b ON a.ticker = b.ticker AND b.month_start = a.month_start + INTERVAL 1 MONTH
)
SELECT ticker, count(*)::INT AS month_count,
       if(min(market) < max(market), regr_slope(change, market), NULL) AS beta,
       stddev_samp(change) * sqrt(12) AS volatility
FROM changes GROUP BY ticker HAVING month_count >= 12
