SELECT date_trunc('month', fetched_at)::DATE AS month_start, ticker, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows
FROM stock_quotes GROUP BY 1, 2
QUALIFY 500 * estimated_rows >= month_rows
