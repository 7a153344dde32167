current_cells AS (
    SELECT *, if(isnan(amount), NULL, amount) AS value, statement_kind || ': ' || line_item AS line
    FROM statement_cells WHERE statement_kind IN ('income', 'balance')
    QUALIFY row_number() OVER (
        PARTITION BY ticker, statement_kind, line_item, period_end
        ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
),
periods AS (
    SELECT ticker, period_end, bool_or(statement_kind = 'balance') AS has_balance,
           max(value) FILTER (line = 'income: Total Revenue') AS revenue,
           max(value) FILTER (line = 'income: Pretax Income') AS pretax_income,
           max(value) FILTER (line = 'balance: Total Assets') AS total_assets,
           max(value) FILTER (line = 'balance: Current Assets') AS current_assets,
           max(value) FILTER (line = 'balance: Current Liabilities') AS current_liabilities,
           max(value) FILTER (line = 'balance: Long Term Debt') AS long_term_debt
    FROM current_cells GROUP BY ALL
)
