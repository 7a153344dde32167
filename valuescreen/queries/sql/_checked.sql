parsed AS (
    SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS doc FROM landed_payloads
),
examined AS (
    SELECT *, CASE feed
        WHEN 'quote' THEN concat_ws(',',
            if(json_type(doc, '/shortName') = 'VARCHAR', NULL, 'shortName'),
            if(json_type(doc, '/sectorDisp') = 'VARCHAR', NULL, 'sectorDisp'),
            if(json_type(doc, '/industryDisp') = 'VARCHAR', NULL, 'industryDisp'),
            if(json_type(doc, '/country') = 'VARCHAR', NULL, 'country'),
            if(json_type(doc, '/trailingEps') IN $json_numbers, NULL, 'trailingEps'),
            if(json_type(doc, '/currentPrice') IN $json_numbers, NULL, 'currentPrice'))
        WHEN 'snapshot' THEN concat_ws(',',
            if(json_type(doc, '/EPS past 5Y') = 'VARCHAR', NULL, 'EPS past 5Y'),
            if(json_type(doc, '/LT Debt~1Eq') = 'VARCHAR', NULL, 'LT Debt/Eq'))
        WHEN 'earnings' THEN if(json_type(doc, '/annualEarnings') = 'ARRAY', '', 'annualEarnings')
        END AS failing_keys
    FROM parsed
),
checked AS (
    SELECT *, CASE
        WHEN feed NOT IN ('quote', 'snapshot', 'income', 'balance', 'actions', 'earnings')
            THEN 'unknown_feed'
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN feed = 'actions' THEN if(
            string_split_regex(payload, '\r?\n')[1] = 'ticker,Date,Dividends,Stock Splits',
            NULL, 'malformed')
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN feed IN ('income', 'balance')
             AND len(list_filter(json_type(doc, '$.*'), lambda kind: kind <> 'OBJECT')) > 0
            THEN 'malformed'
        WHEN failing_keys <> '' THEN 'missing_field'
        END AS reason
    FROM examined
)
