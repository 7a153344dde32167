WITH $latest_quotes
SELECT ticker, industry_disp AS industry, current_price / trailing_eps AS pe,
       count(*) OVER peers AS peer_count,
       (rank() OVER (peers ORDER BY pe) - 1) / peer_count AS cheaper_share,
       median(pe) OVER peers AS median_pe, median_pe * trailing_eps AS peer_price
FROM latest WHERE industry_disp IS NOT NULL AND current_price > 0 AND trailing_eps > 0
WINDOW peers AS (PARTITION BY industry_disp)
