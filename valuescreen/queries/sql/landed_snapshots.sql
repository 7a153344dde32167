WITH $ingested
SELECT payload_id AS snapshot_id, * EXCLUDE (payload_id) FROM new_snapshots
