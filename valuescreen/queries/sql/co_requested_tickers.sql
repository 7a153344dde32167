WITH $listed,
counted AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS requests FROM listed),
pairs AS (
    SELECT a.ticker, b.ticker AS companion, count(*) AS together,
           together / (max(a.requests) + max(b.requests) - together) AS jaccard
    FROM counted a JOIN counted b ON a.request_id = b.request_id AND a.ticker <> b.ticker
    GROUP BY 1, 2 HAVING together >= 2
)
SELECT ticker,
       (row_number() OVER (
           PARTITION BY ticker ORDER BY together DESC, jaccard DESC, companion))::INT AS place,
       companion, together, jaccard
FROM pairs QUALIFY place <= 5
