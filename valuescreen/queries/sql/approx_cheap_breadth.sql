WITH sightings AS (
    SELECT DISTINCT ticker, fetched_at::DATE AS seen_on,
           current_price > 0 AND trailing_eps > 0 AND current_price / trailing_eps < 15 AS is_cheap
    FROM stock_quotes
)
SELECT quote_day, count(DISTINCT ticker) AS quoted_tickers,
       count(DISTINCT ticker) FILTER (is_cheap) AS cheap_tickers
FROM (SELECT DISTINCT seen_on AS quote_day FROM sightings)
JOIN sightings ON seen_on BETWEEN quote_day - 89 AND quote_day
GROUP BY quote_day
