WITH $rejects
SELECT ticker, true AS is_screenable, '' AS reasons FROM market
UNION ALL SELECT ticker, false, reasons FROM rejects
