WITH $ingested,
replacing AS (SELECT * FROM newest WHERE feed = 'actions'),
earlier AS (SELECT DISTINCT * FROM corporate_actions),
later AS (
    SELECT * FROM earlier a
    ANTI JOIN replacing r ON r.ticker = a.ticker AND action_date <= fetched_at::DATE
    UNION
    SELECT ticker, action_date, dividend, split_ratio
    FROM new_actions SEMI JOIN replacing USING (payload_id)
),
fates AS (
    SELECT *, 'kept' AS fate FROM (FROM earlier INTERSECT FROM later)
    UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
)
SELECT ticker, count(*) FILTER (fate = 'kept') AS kept, count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate = 'removed') AS removed,
       max(action_date) FILTER (fate <> 'removed') AS last_action_date
FROM fates FULL JOIN replacing USING (ticker) GROUP BY ALL
