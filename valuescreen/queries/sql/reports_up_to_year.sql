WITH $stored_sources,
$reports
SELECT * EXCLUDE (text) FROM reports WHERE fiscal_year <= 2023
