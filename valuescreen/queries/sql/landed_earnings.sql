WITH $ingested
SELECT * EXCLUDE (payload_id, element_no) FROM new_earnings
