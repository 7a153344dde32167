rated AS (
    SELECT DISTINCT *, current_price / trailing_eps AS pe
    FROM stock_quotes WHERE current_price > 0 AND trailing_eps > 0
)
