WITH $checked
SELECT payload_id, ticker, feed,
       CASE WHEN json_type(doc, '/symbol') = 'VARCHAR' THEN doc ->> 'symbol' END AS symbol
FROM checked WHERE reason IS NULL AND feed IN ('quote', 'earnings')
