WITH $verdicts
SELECT ['industry', 'sector', 'market'][1 + grouping(sector) + grouping(industry)] AS grain,
       sector, industry, rule_name,
       count(*) FILTER (verdict) AS passed, count(*) FILTER (NOT verdict) AS failed,
       count(*) FILTER (verdict IS NULL) AS undecided, passed / count(*) AS pass_rate
FROM verdicts GROUP BY rule_name, ROLLUP (sector, industry)
