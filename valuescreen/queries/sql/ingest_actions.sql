WITH $ingested
SELECT * FROM new_actions
