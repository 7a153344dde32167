SELECT snapshot_id, ticker, eps_past_5y, if(eps_past_5y = '-', 0, $number_value) AS eps_growth_5y_pct
FROM (SELECT *, regexp_replace(eps_past_5y, '%\z', '') AS text FROM screener_snapshots)
