WITH $ingested
SELECT * EXCLUDE (payload_id, line_no) FROM new_actions
