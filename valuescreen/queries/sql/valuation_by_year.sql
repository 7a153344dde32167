WITH runs AS (
    SELECT DISTINCT DATE 'infinity' AS as_of,
           try_cast(left(fiscal_date_ending, 4) AS INT) AS screen_year
    FROM annual_earnings
),
$stored_sources,
$screen_steps
SELECT v.ticker, fiscal_year, eps_0, eps_avg_recent, eps_avg_older, growth_pct, intrinsic_value,
       bad_eps_years
FROM valued v JOIN winning_reports r ON r.ticker = v.ticker AND fiscal_year = screen_year
