splits AS (
    SELECT ticker, action_date, max(split_ratio) AS ratio
    FROM corporate_actions WHERE split_ratio > 0 GROUP BY ALL
),
payments AS (SELECT DISTINCT * FROM corporate_actions WHERE dividend > 0),
adjusted AS (
    SELECT *, current_price / split_factor AS adjusted_price
    FROM (
        SELECT q.*, coalesce(product(ratio), 1) AS split_factor
        FROM (SELECT DISTINCT * FROM stock_quotes WHERE current_price > 0) q
        LEFT JOIN splits s ON s.ticker = q.ticker AND action_date > fetched_at::DATE
        GROUP BY ALL)
)
