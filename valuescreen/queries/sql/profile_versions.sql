WITH sightings AS (
    SELECT *, [short_name, sector_disp, industry_disp, country] AS profile FROM stock_quotes
    WHERE list_count(profile) = 4
    QUALIFY row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY quote_id DESC) = 1
),
marked AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY ticker ORDER BY fetched_at)
                  AS is_change
    FROM sightings
),
versions AS (
    SELECT ticker, version_no, short_name, sector_disp, industry_disp, country,
           min(fetched_at) AS valid_from, count(*) AS quote_count
    FROM (SELECT *, (sum(is_change::INT) OVER (PARTITION BY ticker ORDER BY fetched_at))::INT
                        AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (quote_count),
       lead(valid_from) OVER (PARTITION BY ticker ORDER BY version_no) AS valid_to, quote_count
FROM versions
