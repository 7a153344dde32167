SELECT ticker, fiscal_date_ending, reported_eps, $number_value AS eps
FROM (SELECT *, reported_eps AS text FROM annual_earnings)
