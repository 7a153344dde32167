WITH $checked
SELECT payload_id, ticker, feed, reason,
       if(reason = 'missing_field', failing_keys, NULL) AS missing_keys
FROM checked WHERE reason IS NOT NULL
