SELECT snapshot_id, ticker, lt_debt_eq, if(lt_debt_eq = '-', 0, $number_value) AS lt_debt_equity
FROM (SELECT *, lt_debt_eq AS text FROM screener_snapshots)
