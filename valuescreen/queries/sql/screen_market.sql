WITH $market
SELECT * FROM market
