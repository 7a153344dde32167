WITH $payload_screen
SELECT ticker, company, price, pe, eps_growth_5y_pct, revenue_m, net_current_assets_m,
       dividends_since, eps_0, intrinsic_value, margin_of_safety, max_entry_price, preconditions,
       test_points
FROM scored
