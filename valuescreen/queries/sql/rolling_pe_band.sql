WITH $rated
SELECT quote_id, ticker, pe, count(*) OVER band AS band_count, min(pe) OVER band AS band_low,
       avg(pe) OVER band AS band_mean, max(pe) OVER band AS band_high, pe < band_low AS new_low
FROM rated
WINDOW band AS (
    PARTITION BY ticker ORDER BY fetched_at::DATE - DATE '1970-01-01'
    RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)
