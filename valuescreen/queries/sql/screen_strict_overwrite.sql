WITH $market
SELECT * FROM market
WHERE ticker IN (
        SELECT ticker FROM last_quote
        WHERE return_on_equity IS NOT NULL AND current_ratio IS NOT NULL)
  AND ticker IN (
        SELECT ticker FROM (SELECT ticker, lt_debt_eq AS text FROM last_snapshot)
        WHERE $number_value IS NOT NULL)
