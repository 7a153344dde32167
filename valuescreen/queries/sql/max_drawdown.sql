WITH series AS (
    SELECT *, row_number() OVER in_time AS step, max(market_cap) OVER in_time AS peak,
           market_cap / peak AS ratio
    FROM (SELECT DISTINCT * FROM stock_quotes WHERE market_cap > 0)
    WINDOW in_time AS (PARTITION BY ticker ORDER BY fetched_at, quote_id)
),
troughs AS (
    SELECT * FROM series QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ratio, step) = 1
)
SELECT t.ticker, t.ratio AS trough_ratio,
       min(s.fetched_at) FILTER (s.market_cap = t.peak) AS peak_at,
       min(s.fetched_at) FILTER (s.step = t.step) AS trough_at,
       min(s.fetched_at) FILTER (s.step > t.step AND s.market_cap >= t.peak) AS recovered_at
FROM troughs t LEFT JOIN series s ON s.ticker = t.ticker AND t.ratio < 1 GROUP BY ALL
