WITH RECURSIVE $rated,
clipping(industry, quote_year, kept) AS (
    SELECT industry_disp, year(fetched_at)::INT, list(ln(pe))
    FROM rated WHERE industry_disp IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT industry, quote_year, inliers
    FROM (SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * spread) AS inliers
          FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM clipping))
    WHERE list_min(kept) < list_max(kept) AND len(inliers) < len(kept)
)
SELECT industry, quote_year, max(len(kept)) AS quote_count, min(len(kept)) AS kept_count,
       exp(arg_min(list_avg(kept), len(kept))) AS typical_pe
FROM clipping GROUP BY ALL
