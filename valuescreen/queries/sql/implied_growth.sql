WITH RECURSIVE $latest_quotes,
bisection(ticker, pe, log_r, step) AS (
    SELECT ticker, current_price / trailing_eps, 0::DOUBLE, 32::DOUBLE
    FROM latest WHERE current_price > 0 AND trailing_eps > 0
    UNION ALL
    SELECT ticker, pe,
           log_r + if(list_sum([exp(n * log_r) FOR n IN range(1, 11)]) + 8.5 * exp(10 * log_r) < pe,
                      step, -step),
           step / 2
    FROM bisection WHERE step > 1e-15
)
SELECT ticker, pe, 1.1 * exp(arg_min(log_r, step)) AS growth_factor FROM bisection GROUP BY ALL
