WITH $listed,
known AS (
    SELECT ticker FROM listed UNION SELECT ticker FROM stock_quotes
    UNION SELECT ticker FROM screener_snapshots UNION SELECT ticker FROM statement_cells
    UNION SELECT ticker FROM corporate_actions UNION SELECT ticker FROM annual_earnings
),
seen AS (
    SELECT ticker, ticker IN (SELECT ticker FROM listed) AS requested,
           (SELECT max(fetched_at) FROM stock_quotes WHERE ticker = k.ticker) AS quote_at,
           (SELECT max(fetched_at) FROM screener_snapshots WHERE ticker = k.ticker) AS snapshot_at,
           (SELECT max(fetched_at) FROM statement_cells
            WHERE ticker = k.ticker AND statement_kind = 'income') AS income_at,
           (SELECT max(fetched_at) FROM statement_cells
            WHERE ticker = k.ticker AND statement_kind = 'balance') AS balance_at,
           (SELECT max(fetched_at) FROM annual_earnings WHERE ticker = k.ticker) AS earnings_at,
           (SELECT max(action_date) FROM corporate_actions WHERE ticker = k.ticker)
               AS last_action_date
    FROM known k
)
SELECT *, concat_ws(',',
           if(quote_at + INTERVAL 120 DAY >= TIMESTAMP '2024-04-01', NULL, 'quote'),
           if(snapshot_at + INTERVAL 120 DAY >= TIMESTAMP '2024-04-01', NULL, 'snapshot'),
           if(income_at + INTERVAL 400 DAY >= TIMESTAMP '2024-04-01', NULL, 'income'),
           if(balance_at + INTERVAL 400 DAY >= TIMESTAMP '2024-04-01', NULL, 'balance'),
           if(earnings_at + INTERVAL 400 DAY >= TIMESTAMP '2024-04-01', NULL, 'earnings')) AS due
FROM seen
