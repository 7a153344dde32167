WITH $ingested
SELECT * FROM new_cells
