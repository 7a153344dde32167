WITH $listed
SELECT ticker, count(*) AS request_count, max(requested_at) AS last_requested_at
FROM listed GROUP BY ticker
