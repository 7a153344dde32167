-- The screen for each row of runs(as_of, screen_year), over the five source clauses.
last_quote AS (
    SELECT * FROM runs JOIN quotes ON fetched_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, screen_year, ticker
        ORDER BY fetched_at DESC, origin DESC, quote_id DESC) = 1
),
last_snapshot AS (
    SELECT * FROM runs JOIN snapshots ON fetched_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, screen_year, ticker
        ORDER BY fetched_at DESC, origin DESC, snapshot_id DESC) = 1
),
metrics AS (
    SELECT as_of, screen_year, ticker,
           short_name AS company, sector_disp AS sector, industry_disp AS industry, country,
           printf('%.2f', coalesce(market_cap, 0) / 1e9)::DOUBLE AS market_cap_bn,
           printf('%.2f', coalesce(price_to_book, 0))::DOUBLE AS pb,
           printf('%.2f', coalesce(dividend_yield, 0) * 100)::DOUBLE AS dividend_yield_pct,
           printf('%.2f', coalesce(payout_ratio, 0) * 100)::DOUBLE AS payout_ratio_pct,
           trailing_eps AS eps_ttm,
           if(eps_past_5y = '-', 0, (
               SELECT $number_value
               FROM (SELECT regexp_replace(eps_past_5y, '%\z', '') AS text))) AS eps_growth_5y_pct,
           printf('%.2f', coalesce(return_on_equity, 0) * 100)::DOUBLE AS roe_pct,
           printf('%.2f', coalesce(current_ratio, 0))::DOUBLE AS current_ratio,
           if(lt_debt_eq = '-', 0, (
               SELECT $number_value
               FROM (SELECT lt_debt_eq AS text))) AS lt_debt_equity,
           printf('%.2f', coalesce(debt_to_equity, 0) / 100)::DOUBLE AS total_debt_equity,
           printf('%.2f', current_price)::DOUBLE AS price
    FROM last_quote JOIN last_snapshot USING (as_of, screen_year, ticker)
    WHERE short_name IS NOT NULL AND sector_disp IS NOT NULL AND industry_disp IS NOT NULL
      AND country IS NOT NULL AND trailing_eps IS NOT NULL AND current_price IS NOT NULL
      AND eps_past_5y IS NOT NULL AND lt_debt_eq IS NOT NULL
),
fundamentals AS (
    SELECT *,
           round_even(price / nullif(eps_ttm, 0) * 100, 0) / 100 AS pe,
           round_even(eps_ttm / nullif(price, 0) * 100 * 100, 0) / 100 AS ep_pct,
           CASE WHEN 22.5 * eps_ttm * pb >= 0
                THEN round_even(sqrt(22.5 * eps_ttm * pb) * 100, 0) / 100 END AS price_to_assets
    FROM metrics
),
newest_cells AS (
    SELECT *, if(isnan(amount), NULL, amount) AS value FROM runs JOIN cells ON fetched_at < as_of
    QUALIFY period_end = max(period_end) OVER (
                PARTITION BY as_of, screen_year, ticker, statement_kind)
        AND row_number() OVER (
                PARTITION BY as_of, screen_year, ticker, statement_kind, line_item, period_end
                ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
),
income AS (
    SELECT as_of, screen_year, ticker, period_end,
           max(value) FILTER (line_item = 'Total Revenue') / 1e6 AS revenue_m,
           max(value) FILTER (line_item = 'Pretax Income') / 1e6 AS pretax_income_m
    FROM newest_cells WHERE statement_kind = 'income' GROUP BY ALL
),
balance AS (
    SELECT as_of, screen_year, ticker, period_end,
           max(value) FILTER (line_item = 'Total Assets') / 1e6 AS total_assets_m,
           max(value) FILTER (line_item = 'Current Assets') / 1e6 AS current_assets_m,
           max(value) FILTER (line_item = 'Current Liabilities') / 1e6 AS current_liabilities_m,
           max(value) FILTER (line_item = 'Long Term Debt') / 1e6 AS long_term_debt_m,
           (current_assets_m - current_liabilities_m)$to_cents AS net_current_assets_m
    FROM newest_cells WHERE statement_kind = 'balance' GROUP BY 1, 2, 3, 4
),
record AS (
    SELECT as_of, screen_year, ticker,
           year(min(action_date))::INT AS first_action_year,
           year(max(action_date) FILTER (dividend = 0))::INT AS last_zero_year,
           coalesce(last_zero_year + 1, first_action_year) AS dividends_since
    FROM runs JOIN actions ON action_date < as_of GROUP BY 1, 2, 3
),
$reports,
known_reports AS (
    SELECT as_of, screen_year, ticker, screen_year - fiscal_year AS back, eps$to_cents AS cents
    FROM runs JOIN reports ON fetched_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, screen_year, ticker, fiscal_year
        ORDER BY fiscal_date_ending DESC, fetched_at DESC, eps DESC NULLS LAST) = 1
),
history AS (
    SELECT as_of, screen_year, ticker,
           max(cents) FILTER (back = 0) AS eps_0, max(cents) FILTER (back = 1) AS eps_1,
           max(cents) FILTER (back = 2) AS eps_2, max(cents) FILTER (back = 3) AS eps_3,
           max(cents) FILTER (back = 4) AS eps_4, max(cents) FILTER (back = 5) AS eps_5,
           max(cents) FILTER (back = 6) AS eps_6, max(cents) FILTER (back = 7) AS eps_7,
           max(cents) FILTER (back = 8) AS eps_8, max(cents) FILTER (back = 9) AS eps_9,
           (10 - count(*) FILTER (back BETWEEN 0 AND 9 AND cents >= 0))::INT AS bad_eps_years
    FROM known_reports GROUP BY ALL
),
valued AS (
    SELECT *,
           ((eps_0 + eps_1 + eps_2) / 3)$to_cents AS eps_avg_recent,
           ((eps_7 + eps_8 + eps_9) / 3)$to_cents AS eps_avg_older,
           (eps_avg_recent - eps_avg_older)$to_cents AS growth,
           (growth * 100 / nullif(eps_avg_older, 0))$to_cents AS growth_pct,
           (eps_0 * (8.5 + 2 * ((growth_pct - 31.14) * 0.1)))$to_cents AS intrinsic_value
    FROM history
),
judged AS (
    SELECT fundamentals.*, revenue_m, pretax_income_m, total_assets_m, current_assets_m,
           current_liabilities_m, long_term_debt_m, net_current_assets_m,
           first_action_year, dividends_since,
           valued.* EXCLUDE (as_of, screen_year, ticker, bad_eps_years),
           (intrinsic_value / nullif(price, 0))$to_cents AS margin_of_safety,
           if(eps_ttm * 15 < intrinsic_value, eps_ttm * 15, intrinsic_value)$to_cents
               AS max_entry_price,
           pe < 20 AND pb < 3 AND eps_growth_5y_pct >= 30 AND lt_debt_equity < 1
               AND market_cap_bn >= 10 AND dividend_yield_pct > 0 AS preconditions,
           pretax_income_m >= 50 AS test0,
           revenue_m >= 600 AS test1,
           current_ratio >= 2 AS test2_1,
           long_term_debt_m < net_current_assets_m AS test2_2,
           coalesce(bad_eps_years = 0, false) AS test3,
           coalesce(screen_year - dividends_since >= 20, false) AS test4,
           growth_pct >= 66.3 AS test5,
           pe < 15 AS test6,
           price_to_assets < 22.5 AS test7,
           margin_of_safety > 1 AS test8
    FROM fundamentals
    LEFT JOIN income USING (as_of, screen_year, ticker)
    LEFT JOIN balance USING (as_of, screen_year, ticker)
    LEFT JOIN record USING (as_of, screen_year, ticker)
    LEFT JOIN valued USING (as_of, screen_year, ticker)
),
scored AS (
    SELECT *, len(list_filter(
               [test0, test1, test2_1, test2_2, test3, test4, test5, test6, test7, test8],
               lambda passed: passed))::INT AS test_points
    FROM judged
)
