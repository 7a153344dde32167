WITH $past_screens,
met AS (
    SELECT as_of, ticker, test_points, list_where(
               ['preconditions', 'test0', 'test1', 'test2_1', 'test2_2', 'test3', 'test4',
                'test5', 'test6', 'test7', 'test8'],
               [verdict IS TRUE FOR verdict IN [
                   preconditions, test0, test1, test2_1, test2_2, test3, test4,
                   test5, test6, test7, test8]]) AS rules
    FROM scored
)
SELECT ticker, a.test_points AS old_points, b.test_points AS new_points,
       concat_ws(',', array_to_string(
           [r FOR r IN b.rules IF list_contains(a.rules, r) IS NOT TRUE], ',')) AS rules_gained,
       concat_ws(',', array_to_string(
           [r FOR r IN a.rules IF list_contains(b.rules, r) IS NOT TRUE], ',')) AS rules_lost
FROM (FROM met WHERE as_of = DATE '2024-01-01') a
FULL JOIN (FROM met WHERE as_of = DATE '2024-04-01') b USING (ticker)
WHERE a.rules IS DISTINCT FROM b.rules
