WITH $three_years,
appended(screen_year, last_update) AS (
    VALUES (2021, TIMESTAMP '2024-05-01'), (2022, TIMESTAMP '2024-05-02'),
           (2023, TIMESTAMP '2024-05-03'), (2023, TIMESTAMP '2024-05-04')
)
SELECT $result_columns
FROM yearly JOIN appended USING (screen_year)
