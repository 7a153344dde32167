WITH $market,
wanted AS (
    SELECT ticker, market.country, 'quote' AS kind, fetched_at::DATE AS day
    FROM market JOIN last_quote USING (ticker)
    UNION ALL SELECT ticker, country, 'income', period_end FROM market JOIN income USING (ticker)
),
found AS (
    SELECT ticker, kind, if(country = 'United Marches', 1, (
        SELECT units_per_base FROM exchange_rates AS r
        WHERE r.country = wanted.country AND rate_date <= day AND units_per_base > 0
        ORDER BY rate_date DESC, fetched_at DESC, rate_id DESC LIMIT 1)) AS rate
    FROM wanted
),
converted AS (
    SELECT market.*, q.rate AS quote_rate, i.rate AS income_rate,
           printf('%.2f', coalesce(market_cap, 0) / q.rate / 1e9)::DOUBLE AS cap,
           revenue_m / i.rate AS revenue, pretax_income_m / i.rate AS pretax
    FROM market JOIN last_quote USING (ticker)
    JOIN (FROM found WHERE kind = 'quote') AS q USING (ticker)
    LEFT JOIN (FROM found WHERE kind = 'income') AS i USING (ticker)
)
SELECT ticker, country, quote_rate, income_rate,
       cap AS market_cap_bn, revenue AS revenue_m, pretax AS pretax_income_m,
       pe < 20 AND pb < 3 AND eps_growth_5y_pct >= 30 AND lt_debt_equity < 1
           AND cap >= 10 AND dividend_yield_pct > 0 AS preconditions,
       pretax >= 50 AS test0, revenue >= 600 AS test1,
       len(list_filter(
           [pretax >= 50, revenue >= 600, test2_1, test2_2, test3, test4, test5, test6, test7, test8],
           lambda passed: passed))::INT AS test_points,
       converted.test_points AS local_points
FROM converted
