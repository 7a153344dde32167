WITH $stored_sources,
$reports,
years AS (
    SELECT ticker, fiscal_year, eps$to_cents AS eps FROM winning_reports
    WHERE fiscal_year BETWEEN 2014 AND 2023 AND eps IS NOT NULL
),
counts AS (
    SELECT ticker, count(*)::INT AS year_count, (count(*) FILTER (eps < 0))::INT AS loss_years
    FROM years GROUP BY ticker
),
pairs AS (
    SELECT ticker, b.fiscal_year - a.fiscal_year AS gap, a.eps AS earlier, b.eps AS later
    FROM years a JOIN years b USING (ticker) WHERE gap > 0
)
SELECT ticker, year_count, loss_years,
       (count(*) FILTER (gap = 1 AND later < earlier))::INT AS down_years,
       list_sort(list((later - earlier) / gap))[(count(*) + 1) // 2] AS median_slope,
       min(later / earlier) FILTER (gap = 1 AND earlier > 0) AS worst_ratio
FROM counts JOIN pairs USING (ticker) GROUP BY 1, 2, 3
