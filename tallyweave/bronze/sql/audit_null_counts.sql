WITH ledger AS (
    SELECT COLUMNS(* EXCLUDE (record_seq, ingested_at))::VARCHAR FROM journal_lines
),
cells AS (
    SELECT * FROM ledger UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(*) FILTER (trim(value, E' \t\r\n') = '') AS blank_count,
    column_name <> 'description' AS required,
    NOT required OR null_count = 0 AS passed
FROM (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (record_seq, ingested_at) FROM journal_lines))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
