WITH $current_screen,
points AS (
    SELECT sector, pe, eps_growth_5y_pct AS growth FROM fundamentals
    WHERE pe > 0 AND pe <= 100 AND growth BETWEEN -50 AND 100 AND growth <> 0
)
SELECT sector, count(*) AS company_count,
       if(count(DISTINCT growth) > 1, regr_intercept(pe, growth), NULL) AS base_multiple,
       if(count(DISTINCT growth) > 1, regr_slope(pe, growth), NULL) AS growth_slope,
       if(count(DISTINCT growth) > 1 AND count(DISTINCT pe) > 1, corr(pe, growth) ** 2, NULL)
           AS r_squared
FROM points GROUP BY sector
