WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(* EXCLUDE (record_seq, ingested_at))::VARCHAR FROM journal_lines)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
figures AS (
    SELECT
        column_name,
        count(cells.column_name) AS row_count,
        row_count - count(value) AS null_count,
        count(DISTINCT CASE WHEN column_type = 'DOUBLE' AND value = '-0.0' THEN '0.0' ELSE value END) AS distinct_count,
        CASE WHEN column_type = 'VARCHAR' THEN coalesce(sum(length(value)), 0)::BIGINT END AS char_count
    FROM (SELECT column_name, column_type FROM (DESCRIBE SELECT * EXCLUDE (record_seq, ingested_at) FROM journal_lines))
    LEFT JOIN cells USING (column_name)
    GROUP BY column_name, column_type
)
SELECT unnest(['csv', 'parquet']) AS file_format, * FROM figures
