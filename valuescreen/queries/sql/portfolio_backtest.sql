WITH $outcomes,
quarters AS (
    SELECT as_of, coalesce(list(ticker) FILTER (ticker IS NOT NULL), []) AS held,
           coalesce(avg(factor), 1) AS quarter_factor
    FROM runs LEFT JOIN (FROM outcomes WHERE months = 3 AND test_points >= 7) USING (as_of)
    WHERE as_of <= DATE '2024-01-01' GROUP BY as_of
),
paired AS (SELECT *, coalesce(lag(held) OVER (ORDER BY as_of), []) AS held_before FROM quarters)
SELECT as_of, len(held) AS holdings,
       len(held) - len(list_intersect(held, held_before)) AS bought,
       len(held_before) - len(list_intersect(held, held_before)) AS sold,
       quarter_factor, product(quarter_factor) OVER (ORDER BY as_of) AS wealth
FROM paired
