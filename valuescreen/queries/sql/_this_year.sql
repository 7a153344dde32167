runs AS (SELECT DATE 'infinity' AS as_of, 2023 AS screen_year)
