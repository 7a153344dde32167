WITH RECURSIVE $adjusted,
holdings AS (
    SELECT ticker, min(fetched_at)::DATE AS bought_on, max(fetched_at)::DATE AS sold_on,
           first(adjusted_price ORDER BY fetched_at, quote_id) AS cost,
           last(adjusted_price ORDER BY fetched_at, quote_id) AS proceeds
    FROM adjusted GROUP BY ticker HAVING sold_on - bought_on >= 365
),
receipts AS (
    SELECT ticker, proceeds / cost AS share, (sold_on - bought_on) / 365 AS years FROM holdings
    UNION ALL
    SELECT ticker, dividend / cost, (action_date - bought_on) / 365
    FROM holdings JOIN payments USING (ticker)
    WHERE action_date > bought_on AND action_date <= sold_on
),
bisection(ticker, log_factor, step) AS (
    SELECT ticker, 0::DOUBLE, 256::DOUBLE FROM holdings
    UNION ALL
    SELECT ticker, log_factor + if(sum(share * exp(-log_factor * years)) > 1, step, -step), step / 2
    FROM bisection JOIN receipts USING (ticker)
    WHERE step > 1e-15 GROUP BY ticker, log_factor, step
)
SELECT ticker, bought_on, sold_on,
       (SELECT count(*) - 1 FROM receipts WHERE ticker = h.ticker) AS payment_count,
       (SELECT exp(arg_min(log_factor, step)) FROM bisection WHERE ticker = h.ticker)
           AS yearly_factor
FROM holdings h
