WITH $periods
SELECT p.ticker, p.period_end, b.period_end AS prior_period_end,
       if(b.revenue > 0, p.revenue / b.revenue, NULL) AS revenue_factor,
       if(p.revenue > 0, p.pretax_income / p.revenue, NULL) AS pretax_margin,
       if(b.revenue > 0, b.pretax_income / b.revenue, NULL) AS prior_margin,
       if(p.total_assets > 0, p.long_term_debt / p.total_assets, NULL) AS debt_to_assets
FROM periods p
LEFT JOIN periods b ON b.ticker = p.ticker AND p.period_end - b.period_end BETWEEN 350 AND 380
QUALIFY row_number() OVER (PARTITION BY p.ticker, p.period_end ORDER BY b.period_end DESC) = 1
