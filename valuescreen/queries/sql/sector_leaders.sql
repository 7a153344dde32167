WITH $market
SELECT country, sector,
       (row_number() OVER (
           peers ORDER BY test_points DESC, margin_of_safety DESC NULLS LAST, ticker
       ))::INT AS place,
       ticker, company, test_points, margin_of_safety, preconditions,
       count(*) OVER peers AS group_size, avg(test_points) OVER peers AS group_mean_points
FROM market
WINDOW peers AS (PARTITION BY country, sector)
QUALIFY place <= 10
