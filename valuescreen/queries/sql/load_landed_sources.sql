WITH $loads,
versions AS (
    SELECT 'stock_quotes' AS source, ticker, fetched_at::DATE AS day, list(load_no) AS offered
    FROM all_quotes GROUP BY ticker, fetched_at, origin, quote_id
    UNION ALL SELECT 'screener_snapshots', ticker, fetched_at::DATE, list(load_no)
    FROM all_snapshots GROUP BY ticker, fetched_at, origin, snapshot_id
    UNION ALL SELECT 'statement_cells', ticker, fetched_at::DATE, list(load_no)
    FROM all_cells GROUP BY ticker, fetched_at, statement_kind, line_item, period_end, amount
    UNION ALL SELECT 'corporate_actions', ticker, action_date, list(load_no)
    FROM all_actions GROUP BY ticker, action_date, dividend, split_ratio
    UNION ALL SELECT 'annual_earnings', ticker, fetched_at::DATE, list(load_no)
    FROM all_earnings GROUP BY ticker, fetched_at, fiscal_date_ending, reported_eps
)
SELECT source, ticker,
       sum(greatest(len(list_filter(offered, lambda load_no: load_no = 0)), 1))::BIGINT AS row_count,
       count(*) FILTER (list_min(offered) = 1) AS added_1,
       count(*) FILTER (list_min(offered) = 2) AS added_2,
       count(*) FILTER (list_min(offered) = 3) AS added_3,
       0::BIGINT AS added_4, max(day) AS newest_day
FROM versions GROUP BY source, ticker
