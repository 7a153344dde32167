WITH closes AS (
    SELECT *, date_trunc('month', fetched_at)::DATE AS month_start FROM stock_quotes
    WHERE market_cap > 0 AND country IS NOT NULL AND sector_disp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, month_start ORDER BY fetched_at DESC, quote_id DESC) = 1
),
months AS (
    SELECT a.country, a.sector_disp AS sector, b.month_start, count(*) AS member_count,
           sum(b.market_cap) / sum(a.market_cap) AS month_factor
    FROM closes a
    JOIN closes b ON a.ticker = b.ticker AND b.month_start = a.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, 100 * product(month_factor) OVER (PARTITION BY country, sector ORDER BY month_start)
              AS index_level
FROM months
