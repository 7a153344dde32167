listed AS (
    SELECT DISTINCT request_id, requested_at, screen_year, trim(piece, ' ') AS ticker
    FROM (SELECT *, unnest(string_split(tickers_list, ',')) AS piece FROM screen_requests)
    WHERE trim(piece, ' ') <> ''
)
