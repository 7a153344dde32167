WITH $adjusted
SELECT quote_id, ticker, fetched_at, adjusted_price,
       median(adjusted_price) OVER same_quarter AS median_price,
       adjusted_price / median_price AS price_ratio
FROM adjusted
WINDOW same_quarter AS (PARTITION BY ticker, date_trunc('quarter', fetched_at))
QUALIFY count(*) OVER same_quarter >= 3 AND (price_ratio > 5 OR price_ratio < 0.2)
