WITH $current_screen
SELECT ticker, COLUMNS([
           'market_cap_bn', 'pb', 'dividend_yield_pct', 'payout_ratio_pct', 'eps_ttm',
           'eps_growth_5y_pct', 'roe_pct', 'current_ratio', 'lt_debt_equity', 'total_debt_equity',
           'price', 'pe', 'ep_pct', 'price_to_assets']) IS NULL,
       COLUMNS('_m\z|^eps_[0-9]') IS NULL
FROM scored
