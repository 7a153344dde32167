WITH $current_screen,
paid AS (
    SELECT DISTINCT ticker, year(action_date) AS paid_year
    FROM corporate_actions WHERE dividend > 0 AND paid_year <= 2023
),
streaks AS (
    SELECT ticker, min(paid_year) AS from_year, max(paid_year) AS to_year, count(*) AS years
    FROM (SELECT *, paid_year - row_number() OVER (PARTITION BY ticker ORDER BY paid_year) AS streak
          FROM paid)
    GROUP BY ticker, streak
)
SELECT ticker, coalesce(sum(years), 0)::INT AS paid_years,
       coalesce(max(years), 0)::INT AS longest_run,
       first(from_year ORDER BY years DESC, from_year DESC)::INT AS longest_from,
       coalesce(max(years) FILTER (to_year = 2023), 0)::INT AS current_run,
       current_run >= 20 AS unbroken_twenty, max(dividends_since) <= 2003 AS test4
FROM record LEFT JOIN streaks USING (ticker) GROUP BY ticker
