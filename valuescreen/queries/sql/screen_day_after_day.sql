-- Each run sees its own copy of the sources, told apart by a digit before the ticker.
WITH $this_year,
$loads,
days AS (SELECT unnest([1, 2, 3, 4]) AS day),
quotes AS (SELECT * REPLACE (day || ticker AS ticker) FROM all_quotes JOIN days ON load_no <= day),
snapshots AS (
    SELECT * REPLACE (day || ticker AS ticker) FROM all_snapshots JOIN days ON load_no <= day
),
cells AS (SELECT * REPLACE (day || ticker AS ticker) FROM all_cells JOIN days ON load_no <= day),
actions AS (
    SELECT * REPLACE (day || ticker AS ticker) FROM all_actions JOIN days ON load_no <= day
),
earnings AS (
    SELECT * REPLACE (day || ticker AS ticker) FROM all_earnings JOIN days ON load_no <= day
),
$screen_steps,
$listed
SELECT substr(scored.ticker, 2) AS ticker,
       make_timestamp(2024, 5, left(scored.ticker, 1)::INT, 0, 0, 0) AS last_update,
       company, price, pe, lt_debt_equity, revenue_m, net_current_assets_m, dividends_since,
       eps_0, intrinsic_value, max_entry_price, preconditions, test_points
FROM scored SEMI JOIN listed ON listed.ticker = substr(scored.ticker, 2)
