"""Reference DuckDB queries for the exact reports. Tests compare job output against their results."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 2, 2)),
                            lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS n
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT own, other
    FROM shared JOIN sizes AS a ON a.doc_id = own JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON own = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
passages AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM passages
),
covered AS (
    SELECT *, bool_or(repeats) OVER behind AS removed
    FROM judged WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

CONTAMINATION_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS size
    FROM benchmark
),
wanted AS (
    SELECT item, unnest(list_transform(range(1, len(words) - size + 2),
                        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM items WHERE size > 0
),
offered AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest(list_transform(range(1, len(words) - size + 2),
                  lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM docs, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM offered JOIN wanted USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""
