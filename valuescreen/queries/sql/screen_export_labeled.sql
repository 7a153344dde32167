WITH $three_years,
appended(screen_year, last_update) AS (
    VALUES (2022, TIMESTAMP '2024-05-01'), (2023, TIMESTAMP '2024-05-02')
)
SELECT $result_columns,
       concat_ws('|', 'Ticker', 'Company', 'Sector', 'Industry', 'Country', 'MarketCap(BN)', 'P/B',
           'Dividend Yield(%)', 'Payout Ratio (%)', 'EPS(ttm)', 'EPS growth past 5 years(%)',
           'ROE(%)', 'Current Ratio', 'LT Debt/Equity', 'Total Debt/Equity', 'Price', 'LastUpdate',
           'P/E', 'E/P (%)', 'PriceToAssets', 'Total Revenue(M)', 'Pretax Income(M)',
           'Total Assets(M)', 'Current Assets(M)', 'Current Liabilities(M)', 'Long Term Debt(M)',
           'Net Current Assets(M)', 'First Dividend Record', 'Continue Dividends Payment Since',
           'EPS LastYear', 'EPS LastYear-1', 'EPS LastYear-2', 'EPS LastYear-3', 'EPS LastYear-4',
           'EPS LastYear-5', 'EPS LastYear-6', 'EPS LastYear-7', 'EPS LastYear-8', 'EPS LastYear-9',
           'Recently Years EPS Avg', 'Older Years EPS Avg', 'Growth', 'Growth(%)', 'Value',
           'Margin of Safety', 'Max Entry Price', 'Preconditions', 'Test0', 'Test1', 'Test2-1',
           'Test2-2', 'Test3', 'Test4', 'Test5', 'Test6', 'Test7', 'Test8', 'TestPoints'
       ) AS stored_labels
FROM yearly JOIN appended USING (screen_year)
