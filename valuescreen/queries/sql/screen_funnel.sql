WITH $verdicts,
progress AS (
    SELECT step_no, verdict IS NOT TRUE AS fails,
           sum(fails::INT) OVER (PARTITION BY ticker ORDER BY step_no) AS failed_so_far,
           sum(fails::INT) OVER (PARTITION BY ticker) AS failed_in_all
    FROM verdicts
)
SELECT step_no, rule_name, count(*) FILTER (failed_so_far = 0) AS survivors,
       count(*) FILTER (fails AND failed_so_far = 1) AS lost,
       count(*) FILTER (fails AND failed_in_all = 1) AS sole_blocks
FROM rules LEFT JOIN progress USING (step_no) GROUP BY ALL
