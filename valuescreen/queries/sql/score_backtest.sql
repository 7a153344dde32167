WITH $outcomes
SELECT as_of, test_points, count(*) AS ticker_count, avg(factor) AS mean_factor,
       median(factor) AS median_factor
FROM outcomes WHERE months = 12 GROUP BY ALL
