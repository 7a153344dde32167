-- Every figure that a trace of one step can show, per screenable ticker.
WITH $current_screen
SELECT scored.* EXCLUDE (as_of, screen_year), last_quote.fetched_at,
       coalesce(bad_eps_years, 10) AS bad_eps_years
FROM scored JOIN last_quote USING (ticker) LEFT JOIN history USING (ticker)
