$market,
rules AS (
    SELECT generate_subscripts(names, 1)::INT AS step_no, unnest(names) AS rule_name
    FROM (SELECT ['preconditions', 'test0', 'test1', 'test2_1', 'test2_2', 'test3', 'test4',
                  'test5', 'test6', 'test7', 'test8'] AS names)
),
verdicts AS (
    SELECT ticker, sector, industry, step_no, rule_name,
           [preconditions, test0, test1, test2_1, test2_2, test3, test4,
            test5, test6, test7, test8][step_no] AS verdict
    FROM market, rules
)
