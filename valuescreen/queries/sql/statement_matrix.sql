WITH $periods
SELECT ticker, period_end, revenue / 1e6 AS revenue_m, pretax_income / 1e6 AS pretax_income_m,
       total_assets / 1e6 AS total_assets_m, current_assets / 1e6 AS current_assets_m,
       current_liabilities / 1e6 AS current_liabilities_m, long_term_debt / 1e6 AS long_term_debt_m
FROM periods
