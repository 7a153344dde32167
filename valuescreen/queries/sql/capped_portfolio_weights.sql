WITH RECURSIVE $market,
holdings AS (
    SELECT ticker, country, market_cap_bn / sum(market_cap_bn) OVER portfolio AS raw_weight,
           least(1, 3 / count(*) OVER portfolio) AS cap
    FROM market WHERE test_points >= 7 AND market_cap_bn > 0
    WINDOW portfolio AS (PARTITION BY country)
),
spreading(country, scale, capped) AS (
    SELECT DISTINCT country, 1::DOUBLE, 0::BIGINT FROM holdings
    UNION ALL
    SELECT country,
           (1 - sum(cap) FILTER (scale * raw_weight > cap))
               / sum(raw_weight) FILTER (scale * raw_weight <= cap),
           count(*) FILTER (scale * raw_weight > cap) AS now_capped
    FROM spreading JOIN holdings USING (country)
    GROUP BY country HAVING now_capped > max(capped)
)
SELECT ticker, country, raw_weight, cap, least(cap, max(scale) * raw_weight) AS weight
FROM holdings JOIN spreading USING (country) GROUP BY 1, 2, 3, 4
