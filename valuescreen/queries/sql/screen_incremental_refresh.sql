WITH starting AS (WITH $market SELECT ticker FROM market),
$this_year,
$ingested,
quotes AS (
    SELECT *, 0 AS origin FROM stock_quotes
    UNION ALL BY NAME SELECT *, payload_id AS quote_id, 1 AS origin FROM new_quotes
),
snapshots AS (
    SELECT *, 0 AS origin FROM screener_snapshots
    UNION ALL BY NAME SELECT *, payload_id AS snapshot_id, 1 AS origin FROM new_snapshots
),
cells AS (FROM statement_cells UNION ALL BY NAME FROM new_cells),
actions AS (FROM corporate_actions UNION ALL BY NAME FROM new_actions),
earnings AS (FROM annual_earnings UNION ALL BY NAME FROM new_earnings),
$screen_steps,
$listed
SELECT ticker,
       CASE WHEN ticker NOT IN (FROM starting) THEN 'inserted'
            WHEN ticker IN (SELECT ticker FROM usable) THEN 'refreshed'
            ELSE 'kept' END AS outcome,
       company, price, pe, lt_debt_equity, revenue_m, net_current_assets_m, dividends_since,
       eps_0, intrinsic_value, max_entry_price, preconditions, test_points
FROM scored SEMI JOIN listed USING (ticker)
