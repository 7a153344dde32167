SELECT ticker, fiscal_date_ending,
       try_cast(regexp_extract(fiscal_date_ending, '^[0-9]{4}') AS INT) AS fiscal_year
FROM annual_earnings
