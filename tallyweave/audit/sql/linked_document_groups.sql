WITH RECURSIVE cited AS (
    SELECT document AS a, unnest(regexp_extract_all(description, 'DOC-[0-9]+-[0-9]+')) AS b FROM lines
),
links AS (
    SELECT a, b FROM cited WHERE a <> b UNION SELECT b, a FROM cited WHERE a <> b
),
reached(document, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = document WHERE origin < b
),
members AS (
    SELECT document, min(origin) AS group_id FROM reached GROUP BY document
)
SELECT
    document AS document_reference,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(debits) OVER (PARTITION BY group_id), 0) AS group_debit_usd
FROM members
LEFT JOIN (SELECT document, sum(debit) AS debits FROM lines GROUP BY document) USING (document)
