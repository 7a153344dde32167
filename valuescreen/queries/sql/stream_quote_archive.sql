SELECT DISTINCT quote_id, ticker, fetched_at, current_price,
       if(short_name IS NULL OR sector_disp IS NULL OR industry_disp IS NULL OR country IS NULL
          OR trailing_eps IS NULL OR current_price IS NULL, 'rejects', 'archive') AS stored_in
FROM stock_quotes
