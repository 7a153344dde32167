$market,
rejects AS (
    SELECT ticker, concat_ws(',',
               if(quote_id IS NULL, 'no_quote', nullif(concat_ws(',',
                   if(short_name IS NULL, 'short_name', NULL),
                   if(sector_disp IS NULL, 'sector_disp', NULL),
                   if(industry_disp IS NULL, 'industry_disp', NULL),
                   if(country IS NULL, 'country', NULL),
                   if(trailing_eps IS NULL, 'trailing_eps', NULL),
                   if(current_price IS NULL, 'current_price', NULL)), '')),
               if(snapshot_id IS NULL, 'no_snapshot', nullif(concat_ws(',',
                   if(eps_past_5y IS NULL, 'eps_past_5y', NULL),
                   if(lt_debt_eq IS NULL, 'lt_debt_eq', NULL)), ''))) AS reasons
    FROM (SELECT ticker FROM listed EXCEPT SELECT ticker FROM market)
    LEFT JOIN last_quote USING (ticker)
    LEFT JOIN last_snapshot USING (ticker)
)
