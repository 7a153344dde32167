WITH $listed,
asked AS (
    SELECT request_id, ticker, try_cast(screen_year AS INT) AS screen_year
    FROM listed WHERE regexp_full_match(listed.screen_year, ' *[0-9]{4} *')
),
runs AS (SELECT DISTINCT DATE 'infinity' AS as_of, screen_year FROM asked),
$stored_sources,
$screen_steps
SELECT request_id, ticker, screen_year, if(company IS NULL, 'rejected', 'scored') AS status,
       price, eps_0, growth_pct, intrinsic_value, margin_of_safety, max_entry_price,
       preconditions, test3, test4, test_points
FROM asked LEFT JOIN scored USING (ticker, screen_year)
