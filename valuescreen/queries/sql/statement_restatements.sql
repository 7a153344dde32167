WITH versions AS (
    SELECT ticker, statement_kind, line_item, period_end, fetched_at,
           max(amount) FILTER (NOT isnan(amount)) AS new_amount
    FROM statement_cells GROUP BY ALL
),
compared AS (
    SELECT *, lag(fetched_at) OVER cell AS previous_at, lag(new_amount) OVER cell AS old_amount
    FROM versions
    WINDOW cell AS (PARTITION BY ticker, statement_kind, line_item, period_end ORDER BY fetched_at)
)
SELECT ticker, statement_kind, line_item, period_end,
       (row_number() OVER (
           PARTITION BY ticker, statement_kind, line_item, period_end ORDER BY fetched_at))::INT
           AS change_no,
       previous_at, fetched_at AS restated_at, old_amount, new_amount
FROM compared WHERE previous_at IS NOT NULL AND old_amount IS DISTINCT FROM new_amount
