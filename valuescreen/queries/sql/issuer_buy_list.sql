WITH RECURSIVE $issuers,
$market,
best_listings AS (
    SELECT * FROM market JOIN issuers USING (ticker)
    WHERE preconditions AND price > 0 AND price <= max_entry_price
    QUALIFY row_number() OVER (
        PARTITION BY issuer ORDER BY test_points DESC, margin_of_safety DESC, ticker) = 1
)
SELECT ticker,
       row_number() OVER (ORDER BY test_points DESC, margin_of_safety DESC, ticker) AS place,
       issuer, company, sector, price, max_entry_price, price / max_entry_price AS entry_ratio,
       margin_of_safety, test_points, listing_count
FROM best_listings
