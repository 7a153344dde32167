WITH $ingested
SELECT * EXCLUDE (payload_id) FROM new_cells WHERE statement_kind = 'balance'
