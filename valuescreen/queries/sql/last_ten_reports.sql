WITH $stored_sources,
$reports
SELECT ticker, fiscal_year,
       (row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC))::INT AS place,
       2023 - fiscal_year AS years_back, fiscal_date_ending, eps
FROM winning_reports WHERE fiscal_year <= 2023 QUALIFY place <= 10
