WITH $current_screen,
filled AS (
    SELECT ticker, test3, test4, test_points AS points_without_gaps,
           coalesce(COLUMNS([
               'price', 'pe', 'pb', 'eps_ttm', 'eps_growth_5y_pct', 'lt_debt_equity',
               'market_cap_bn', 'dividend_yield_pct', 'current_ratio', 'price_to_assets',
               'revenue_m', 'pretax_income_m', 'long_term_debt_m', 'net_current_assets_m',
               'eps_0', 'eps_avg_older', 'growth']), 'NaN'::DOUBLE),
           growth_pct AS known_growth_pct, intrinsic_value AS known_value,
           margin_of_safety AS known_margin
    FROM scored
),
-- NaN takes the place of every unknown figure, unless a zero divisor caused it.
revalued AS (
    SELECT *,
           if(eps_avg_older = 0, NULL, coalesce(known_growth_pct, 'NaN'::DOUBLE)) AS growth_pct,
           if(eps_avg_older = 0, NULL, coalesce(known_value, 'NaN'::DOUBLE)) AS value,
           if(eps_avg_older = 0 OR price = 0, NULL, coalesce(known_margin, 'NaN'::DOUBLE)) AS margin
    FROM filled
)
SELECT ticker,
       if(eps_ttm * 15 < value, eps_ttm * 15, value)$to_cents AS max_entry_price,
       pe < 20 AND pb < 3 AND eps_growth_5y_pct >= 30 AND lt_debt_equity < 1
           AND market_cap_bn >= 10 AND dividend_yield_pct > 0 AS preconditions,
       pretax_income_m >= 50 AS test0,
       revenue_m >= 600 AS test1,
       current_ratio >= 2 AS test2_1,
       long_term_debt_m < net_current_assets_m AS test2_2,
       test3,
       test4,
       growth_pct >= 66.3 AS test5,
       pe < 15 AS test6,
       price_to_assets < 22.5 AS test7,
       margin > 1 AS test8,
       len(list_filter([test0, test1, test2_1, test2_2, test3, test4, test5, test6, test7, test8],
                       lambda passed: passed))::INT AS test_points,
       test_points - points_without_gaps AS gap_points
FROM revalued
