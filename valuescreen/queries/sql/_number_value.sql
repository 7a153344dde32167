-- The value of the column `text` if that is a plain finite decimal number.
CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(try_cast(text AS DOUBLE))
     THEN try_cast(text AS DOUBLE) END
