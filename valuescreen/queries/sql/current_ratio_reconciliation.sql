WITH $latest_quotes,
$periods,
sheets AS (
    SELECT ticker,
           if(current_liabilities > 0, current_assets / current_liabilities, NULL) AS sheet_ratio
    FROM periods WHERE has_balance
    QUALIFY period_end = max(period_end) OVER (PARTITION BY ticker)
)
SELECT ticker, current_ratio AS quoted_ratio, sheet_ratio,
       CASE WHEN quoted_ratio IS NULL AND sheet_ratio IS NULL THEN 'neither'
            WHEN sheet_ratio IS NULL THEN 'quote_only'
            WHEN quoted_ratio IS NULL THEN 'sheet_only'
            WHEN (quoted_ratio >= 2) <> (sheet_ratio >= 2) THEN 'flips_test'
            WHEN abs(quoted_ratio - sheet_ratio) > 0.1 * abs(sheet_ratio) THEN 'differs'
            ELSE 'agrees' END AS verdict
FROM latest FULL JOIN sheets USING (ticker)
