$past_screens,
$adjusted,
closes AS (
    SELECT as_of, ticker, adjusted_price FROM runs JOIN adjusted ON fetched_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, ticker ORDER BY fetched_at DESC, quote_id DESC) = 1
),
outcomes AS (
    SELECT s.*, datediff('month', buy.as_of, sell.as_of) AS months,
           (sell.adjusted_price + (
               SELECT coalesce(sum(dividend), 0) FROM payments p
               WHERE p.ticker = s.ticker AND action_date >= buy.as_of AND action_date < sell.as_of
           )) / buy.adjusted_price AS factor
    FROM scored s
    JOIN closes buy ON buy.ticker = s.ticker AND buy.as_of = s.as_of
    JOIN closes sell ON sell.ticker = s.ticker AND datediff('month', s.as_of, sell.as_of) IN (3, 12)
)
