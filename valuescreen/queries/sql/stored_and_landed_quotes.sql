WITH $ingested
SELECT * FROM stock_quotes UNION ALL BY NAME SELECT * FROM new_quotes
