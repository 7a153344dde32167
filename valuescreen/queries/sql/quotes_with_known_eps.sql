WITH $stored_sources,
$reports
SELECT quote_id, q.ticker, q.fetched_at, fiscal_year, eps AS annual_eps, r.fetched_at AS known_at,
       if(current_price > 0 AND eps > 0, current_price / eps, NULL) AS annual_pe
FROM stock_quotes q
LEFT JOIN reports r ON r.ticker = q.ticker AND r.fetched_at <= q.fetched_at AND eps IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY quote_id ORDER BY fiscal_date_ending DESC, r.fetched_at DESC, eps DESC) = 1
