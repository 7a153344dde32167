ticker, company, sector, industry, country, market_cap_bn, pb, dividend_yield_pct,
payout_ratio_pct, eps_ttm, eps_growth_5y_pct, roe_pct, current_ratio, lt_debt_equity,
total_debt_equity, price, last_update, pe, ep_pct, price_to_assets, revenue_m, pretax_income_m,
total_assets_m, current_assets_m, current_liabilities_m, long_term_debt_m, net_current_assets_m,
first_action_year, dividends_since, eps_0, eps_1, eps_2, eps_3, eps_4, eps_5, eps_6, eps_7, eps_8,
eps_9, eps_avg_recent, eps_avg_older, growth, growth_pct, intrinsic_value, margin_of_safety,
max_entry_price, preconditions, test0, test1, test2_1, test2_2, test3, test4, test5, test6, test7,
test8, test_points
