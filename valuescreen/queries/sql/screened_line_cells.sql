SELECT * FROM statement_cells
WHERE statement_kind = 'income' AND line_item IN ('Total Revenue', 'Pretax Income')
   OR statement_kind = 'balance'
      AND line_item IN ('Total Assets', 'Current Assets', 'Current Liabilities', 'Long Term Debt')
