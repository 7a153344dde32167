WITH $checked,
marked AS (
    SELECT *, fetched_at > INTERVAL 30 MINUTE
                  + lag(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at) AS after_pause
    FROM checked
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY fetched_at) AS burst
    FROM marked
)
SELECT ticker, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS payload_count,
       (count(DISTINCT feed) FILTER (reason IS NULL))::INT AS usable_feeds,
       usable_feeds = 6 AS is_complete
FROM numbered GROUP BY ticker, burst
