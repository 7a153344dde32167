WITH $market,
grid AS (
    FROM unnest([10, 15, 20, 25]::DOUBLE[]) AS a(pe_limit),
         unnest([33.3, 66.3, 100]::DOUBLE[]) AS b(growth_limit),
         unnest([1.5, 2, 2.5]::DOUBLE[]) AS c(ratio_limit)
),
rescored AS (
    SELECT grid.*, test_points,
           len(list_filter([test0, test1, current_ratio >= ratio_limit, test2_2, test3, test4,
                            growth_pct >= growth_limit, pe < pe_limit, test7, test8],
                           lambda passed: passed)) AS points
    FROM grid LEFT JOIN market ON true
)
SELECT pe_limit, growth_limit, ratio_limit, sum(points)::BIGINT AS total_points,
       count(*) FILTER (points = 10) AS perfect, count(*) FILTER (points > test_points) AS gained,
       count(*) FILTER (points < test_points) AS lost
FROM rescored GROUP BY ALL
