SELECT quote_id, ticker, fetched_at,
       lag(pe) OVER (PARTITION BY ticker ORDER BY fetched_at, quote_id) AS previous_pe,
       pe, pe < 15 AS passes
FROM (SELECT DISTINCT *, current_price / trailing_eps AS pe
      FROM stock_quotes WHERE current_price > 0 AND trailing_eps <> 0)
QUALIFY passes <> (previous_pe < 15)
