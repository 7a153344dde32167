('BIGINT', 'UBIGINT', 'DOUBLE')
