$this_year,
$ingested,
quotes AS (
    SELECT *, payload_id AS quote_id, 1 AS origin
    FROM new_quotes SEMI JOIN newest USING (payload_id)
    WHERE ticker IN (SELECT ticker FROM newest WHERE feed = 'earnings')
),
snapshots AS (
    SELECT *, payload_id AS snapshot_id, 1 AS origin
    FROM new_snapshots SEMI JOIN newest USING (payload_id)
),
cells AS (SELECT * FROM new_cells SEMI JOIN newest USING (payload_id)),
actions AS (SELECT * FROM new_actions SEMI JOIN newest USING (payload_id)),
earnings AS (SELECT * FROM new_earnings SEMI JOIN newest USING (payload_id)),
$screen_steps
