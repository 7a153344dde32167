WITH $market,
stored AS (
    SELECT ticker, price, eps_ttm, COLUMNS('^eps_[0-9]'), test_points AS stored_points,
           test_points - if(test5, 1, 0) - if(test8, 1, 0) AS other_points
    FROM market
)
SELECT ticker,
       ((eps_0 + eps_1 + eps_2 + eps_3 + eps_4) / 5)$to_cents AS eps_avg_recent,
       ((eps_5 + eps_6 + eps_7 + eps_8 + eps_9) / 5)$to_cents AS eps_avg_older,
       (eps_avg_recent - eps_avg_older)$to_cents AS growth,
       (growth * 100 / nullif(eps_avg_older, 0))$to_cents AS growth_pct,
       (eps_0 * (8.5 + 2 * ((growth_pct - 31.14) * 0.1)))$to_cents AS intrinsic_value,
       (intrinsic_value / nullif(price, 0))$to_cents AS margin_of_safety,
       if(eps_ttm * 15 < intrinsic_value, eps_ttm * 15, intrinsic_value)$to_cents
           AS max_entry_price,
       growth_pct >= 66.3 AS test5,
       margin_of_safety > 1 AS test8,
       other_points + if(test5, 1, 0) + if(test8, 1, 0) AS test_points,
       stored_points
FROM stored
