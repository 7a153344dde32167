$checked,
usable AS (SELECT * FROM checked WHERE reason IS NULL),
-- A JSON value cast to text keeps the quote marks of a string, so only numbers convert.
new_quotes AS (
    SELECT payload_id, ticker, fetched_at,
           doc ->> 'shortName' AS short_name,
           doc ->> 'sectorDisp' AS sector_disp,
           doc ->> 'industryDisp' AS industry_disp,
           doc ->> 'country' AS country,
           CASE WHEN json_type(doc, '/marketCap') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'marketCap' AS BIGINT) END AS market_cap,
           try_cast((doc -> 'priceToBook') || '' AS DOUBLE) AS price_to_book,
           try_cast((doc -> 'dividendYield') || '' AS DOUBLE) AS dividend_yield,
           try_cast((doc -> 'payoutRatio') || '' AS DOUBLE) AS payout_ratio,
           try_cast((doc -> 'trailingEps') || '' AS DOUBLE) AS trailing_eps,
           try_cast((doc -> 'returnOnEquity') || '' AS DOUBLE) AS return_on_equity,
           try_cast((doc -> 'currentRatio') || '' AS DOUBLE) AS current_ratio,
           try_cast((doc -> 'debtToEquity') || '' AS DOUBLE) AS debt_to_equity,
           try_cast((doc -> 'currentPrice') || '' AS DOUBLE) AS current_price
    FROM usable WHERE feed = 'quote'
),
new_snapshots AS (
    SELECT payload_id, ticker, fetched_at,
           doc ->> '/EPS past 5Y' AS eps_past_5y, doc ->> '/LT Debt~1Eq' AS lt_debt_eq
    FROM usable WHERE feed = 'snapshot'
),
new_cells AS (
    SELECT payload_id, ticker, feed AS statement_kind, line.key AS line_item,
           try_cast(cell.key AS DATE) AS period_end,
           try_cast(cell.value || '' AS DOUBLE) AS amount, fetched_at
    FROM (FROM usable WHERE feed IN ('income', 'balance')),
         json_each(doc) AS line, json_each(line.value) AS cell
    WHERE regexp_full_match(cell.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(cell.key AS DATE) >= DATE '0001-01-01'
),
action_lines AS (
    SELECT payload_id, ticker, generate_subscripts(lines, 1)::INT AS line_no,
           string_split(unnest(lines), ',') AS fields
    FROM (SELECT *, string_split_regex(payload, '\r?\n') AS lines
          FROM usable WHERE feed = 'actions')
),
new_actions AS (
    SELECT payload_id, line_no, ticker, try_cast(left(fields[2], 10) AS DATE) AS action_date,
           (SELECT $number_value FROM (SELECT fields[3] AS text)) AS dividend,
           (SELECT $number_value FROM (SELECT fields[4] AS text)) AS split_ratio
    FROM action_lines
    WHERE line_no > 1 AND len(fields) = 4 AND action_date >= DATE '0001-01-01'
      AND regexp_matches(fields[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
elements AS (
    SELECT *, generate_subscripts(items, 1)::INT AS element_no, unnest(items) AS item
    FROM (SELECT *, json_extract(doc, '$.annualEarnings[*]') AS items
          FROM usable WHERE feed = 'earnings')
),
new_earnings AS (
    SELECT payload_id, element_no, ticker,
           CASE WHEN json_type(item, '/fiscalDateEnding') = 'VARCHAR'
                THEN item ->> 'fiscalDateEnding' END AS fiscal_date_ending,
           CASE WHEN json_type(item, '/reportedEPS') = 'VARCHAR'
                THEN item ->> 'reportedEPS' END AS reported_eps,
           fetched_at
    FROM elements
),
newest AS (
    SELECT payload_id, ticker, feed, fetched_at FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY ticker, feed ORDER BY fetched_at DESC, payload_id DESC) = 1
)
