WITH judged AS (
    SELECT 'stock_quotes' AS source, ticker, copies,
           count(*) OVER (PARTITION BY ticker, fetched_at) > 1 AS conflicts,
           short_name IS NULL OR sector_disp IS NULL OR industry_disp IS NULL OR country IS NULL
               OR trailing_eps IS NULL OR current_price IS NULL AS lacks,
           current_price <= 0 AS wrong
    FROM (SELECT *, count(*) AS copies FROM stock_quotes GROUP BY ALL)
    UNION ALL
    SELECT 'screener_snapshots', ticker, copies, count(*) OVER (PARTITION BY ticker, fetched_at) > 1,
           eps_past_5y IS NULL OR lt_debt_eq IS NULL,
           eps_past_5y <> '-' AND (
               SELECT $number_value
               FROM (SELECT regexp_replace(eps_past_5y, '%\z', '') AS text)) IS NULL
           OR lt_debt_eq <> '-' AND (SELECT $number_value FROM (SELECT lt_debt_eq AS text)) IS NULL
    FROM (SELECT *, count(*) AS copies FROM screener_snapshots GROUP BY ALL)
    UNION ALL
    SELECT 'statement_cells', ticker, copies,
           count(*) OVER (PARTITION BY ticker, fetched_at, statement_kind, line_item, period_end) > 1,
           amount IS NULL, statement_kind NOT IN ('income', 'balance')
    FROM (SELECT *, count(*) AS copies
          FROM (SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM statement_cells)
          GROUP BY ALL)
    UNION ALL
    SELECT 'corporate_actions', ticker, copies, false,
           dividend IS NULL OR split_ratio IS NULL, dividend < 0 OR split_ratio < 0
    FROM (SELECT *, count(*) AS copies FROM corporate_actions GROUP BY ALL)
    UNION ALL
    SELECT 'annual_earnings', ticker, copies,
           count(*) OVER (PARTITION BY ticker, fetched_at, fiscal_date_ending) > 1,
           fiscal_date_ending IS NULL OR reported_eps IS NULL,
           NOT regexp_matches(fiscal_date_ending, '^[0-9]{4}')
               OR text IS NOT NULL AND ($number_value) IS NULL
    FROM (SELECT *, reported_eps AS text, count(*) AS copies FROM annual_earnings GROUP BY ALL)
)
SELECT source, ticker, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated,
       count(*) FILTER (conflicts) AS conflicting, count(*) FILTER (lacks) AS incomplete,
       count(*) FILTER (wrong) AS invalid
FROM judged GROUP BY source, ticker
