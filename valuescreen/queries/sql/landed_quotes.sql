WITH $ingested
SELECT payload_id AS quote_id, * EXCLUDE (payload_id) FROM new_quotes
