WITH $ingested
SELECT * EXCLUDE (text),
       try_cast(nullif(regexp_extract(fiscal_date_ending, '^[0-9]{4}'), '') AS INT) AS fiscal_year,
       $number_value AS eps
FROM (SELECT *, reported_eps AS text FROM new_earnings)
