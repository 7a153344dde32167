WITH $ingested,
offered AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount), true AS is_stored
    FROM statement_cells
    UNION ALL BY NAME SELECT *, false AS is_stored FROM new_cells
),
merged AS (
    SELECT ticker, statement_kind, line_item, period_end, bool_or(is_stored) AS was_stored,
           first(amount ORDER BY fetched_at DESC, amount DESC NULLS LAST) AS new_amount,
           first(amount ORDER BY fetched_at DESC, amount DESC NULLS LAST) FILTER (is_stored)
               AS old_amount,
           max(fetched_at) AS fetched_at
    FROM offered GROUP BY ALL
)
SELECT ticker, statement_kind, line_item, period_end, new_amount AS amount, fetched_at,
       CASE WHEN NOT was_stored THEN 'inserted'
            WHEN new_amount IS DISTINCT FROM old_amount THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged
