WITH $ingested
SELECT * FROM new_quotes
