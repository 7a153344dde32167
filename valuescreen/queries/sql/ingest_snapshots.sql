WITH $ingested
SELECT *,
       if(eps_past_5y = '-', 0, (
           SELECT $number_value
           FROM (SELECT regexp_replace(eps_past_5y, '%\z', '') AS text))) AS eps_growth_5y_pct,
       if(lt_debt_eq = '-', 0, (
           SELECT $number_value
           FROM (SELECT lt_debt_eq AS text))) AS lt_debt_equity
FROM new_snapshots
