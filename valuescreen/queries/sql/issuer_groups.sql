WITH RECURSIVE $issuers
SELECT * FROM issuers
