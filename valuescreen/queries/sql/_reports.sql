reports AS (
    SELECT *, try_cast(left(fiscal_date_ending, 4) AS INT) AS fiscal_year,
           $number_value AS eps
    FROM (SELECT *, reported_eps AS text FROM earnings)
    WHERE regexp_matches(fiscal_date_ending, '^[0-9]{4}')
),
winning_reports AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fiscal_year
        ORDER BY fiscal_date_ending DESC, fetched_at DESC, eps DESC NULLS LAST) = 1
)
