quotes AS (SELECT *, 0 AS origin FROM stock_quotes),
snapshots AS (SELECT *, 0 AS origin FROM screener_snapshots),
cells AS (SELECT * FROM statement_cells),
actions AS (SELECT * FROM corporate_actions),
earnings AS (SELECT * FROM annual_earnings)
