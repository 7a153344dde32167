WITH $past_screens,
earlier AS (SELECT (as_of + INTERVAL 3 MONTH)::DATE AS as_of, ticker, test_points FROM scored),
moves AS (
    SELECT as_of, coalesce(earlier.test_points, -1) AS from_points,
           coalesce(scored.test_points, -1) AS to_points, count(*) AS ticker_count
    FROM earlier FULL JOIN scored USING (as_of, ticker)
    WHERE as_of BETWEEN DATE '2021-07-01' AND DATE '2024-04-01' GROUP BY ALL
)
SELECT *, ticker_count / sum(ticker_count) OVER (PARTITION BY as_of, from_points) AS fraction
FROM moves
