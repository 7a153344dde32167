$ingested,
-- The first of the four loads that brings each usable response.
loads AS (
    SELECT DISTINCT payload_id,
           CASE WHEN fetched_at < DATE '2024-04-01' THEN 3
                WHEN fetched_at < DATE '2024-04-08' THEN 1 ELSE 2 END AS load_no
    FROM usable
),
all_quotes AS (
    SELECT *, 0 AS origin, 0 AS load_no FROM stock_quotes
    UNION ALL BY NAME
    SELECT *, payload_id AS quote_id, 1 AS origin FROM new_quotes JOIN loads USING (payload_id)
),
all_snapshots AS (
    SELECT *, 0 AS origin, 0 AS load_no FROM screener_snapshots
    UNION ALL BY NAME
    SELECT *, payload_id AS snapshot_id, 1 AS origin FROM new_snapshots JOIN loads USING (payload_id)
),
all_cells AS (
    SELECT *, 0 AS load_no FROM statement_cells
    UNION ALL BY NAME FROM new_cells JOIN loads USING (payload_id)
),
all_actions AS (
    SELECT *, 0 AS load_no FROM corporate_actions
    UNION ALL BY NAME FROM new_actions JOIN loads USING (payload_id)
),
all_earnings AS (
    SELECT *, 0 AS load_no FROM annual_earnings
    UNION ALL BY NAME
    SELECT ticker, fiscal_date_ending, reported_eps, fetched_at, load_no
    FROM new_earnings JOIN loads USING (payload_id)
)
