WITH $stored_sources,
$reports
SELECT ticker, fiscal_year, fiscal_date_ending, eps, 2023 - fiscal_year AS years_back
FROM winning_reports WHERE years_back BETWEEN 0 AND 9
