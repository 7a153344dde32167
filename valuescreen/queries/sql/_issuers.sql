named AS (
    SELECT DISTINCT ticker, trim(short_name, ' ') AS name, trim(country, ' ') AS land
    FROM stock_quotes WHERE name <> '' AND land <> ''
),
reached(ticker, other) AS (
    SELECT ticker, ticker FROM stock_quotes
    UNION
    SELECT reached.ticker, b.ticker
    FROM reached JOIN named a ON a.ticker = other JOIN named b USING (name, land)
),
issuers AS (
    SELECT ticker, min(other) AS issuer, count(*) AS listing_count FROM reached GROUP BY ticker
)
