WITH $listed
SELECT DISTINCT ticker FROM listed
