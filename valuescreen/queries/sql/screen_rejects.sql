WITH $rejects
SELECT * FROM rejects
