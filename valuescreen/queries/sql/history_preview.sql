WITH $three_years,
appended(screen_year, last_update) AS (
    VALUES (2022, TIMESTAMP '2024-05-01'), (2023, TIMESTAMP '2024-05-02')
)
SELECT $result_columns
FROM yearly JOIN appended USING (screen_year)
ORDER BY ticker, last_update LIMIT 20
