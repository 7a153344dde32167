SELECT * FROM statement_cells
QUALIFY period_end = max(period_end) OVER (PARTITION BY ticker, statement_kind)
