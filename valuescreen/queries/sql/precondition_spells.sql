WITH paired AS (
    SELECT q.*, eps_past_5y, lt_debt_eq
    FROM stock_quotes q
    LEFT JOIN screener_snapshots s ON s.ticker = q.ticker AND s.fetched_at <= q.fetched_at
    QUALIFY row_number() OVER (
        PARTITION BY quote_id ORDER BY s.fetched_at DESC, snapshot_id DESC) = 1
),
judged AS (
    SELECT *, (
        list_count([short_name, sector_disp, industry_disp, country]) = 4
        AND round_even(printf('%.2f', current_price)::DOUBLE / nullif(trailing_eps, 0) * 100, 0)
                / 100 < 20
        AND printf('%.2f', coalesce(price_to_book, 0))::DOUBLE < 3
        AND printf('%.2f', coalesce(market_cap, 0) / 1e9)::DOUBLE >= 10
        AND printf('%.2f', coalesce(dividend_yield, 0) * 100)::DOUBLE > 0
        AND (SELECT $number_value
             FROM (SELECT regexp_replace(eps_past_5y, '%\z', '') AS text)) >= 30
        AND (lt_debt_eq = '-' OR (SELECT $number_value FROM (SELECT lt_debt_eq AS text)) < 1)
    ) IS TRUE AS eligible
    FROM paired
),
numbered AS (
    SELECT *, sum((NOT eligible)::INT) OVER in_time AS spell,
           lead(fetched_at) OVER in_time AS next_at
    FROM judged WINDOW in_time AS (PARTITION BY ticker ORDER BY fetched_at, quote_id)
)
SELECT first(quote_id ORDER BY fetched_at, quote_id) AS first_quote_id, ticker,
       min(fetched_at) AS started_at, last(next_at ORDER BY fetched_at, quote_id) AS ended_at,
       count(*) AS quote_count, min(current_price) AS lowest_price
FROM numbered WHERE eligible GROUP BY ticker, spell
