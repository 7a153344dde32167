runs AS (
    SELECT day::DATE AS as_of, (year(day) - if(month(day) = 1, 2, 1))::INT AS screen_year
    FROM generate_series(DATE '2021-04-01', DATE '2024-04-01', INTERVAL 3 MONTH) AS days(day)
),
$stored_sources,
$screen_steps
