WITH delivered AS (
    SELECT DISTINCT
        record_seq, trim(entry_id, E' \t\r\n') AS entry_id, line_number, entry_date, account_code, entry_type,
        amount_usd, make_timestamp(epoch_us(ingested_at)) AS ingested_at
    FROM journal_lines
),
current_versions AS (
    SELECT DISTINCT max(record_seq) OVER (
        PARTITION BY entry_id, line_number ORDER BY greatest(ingested_at, TIMESTAMP '2026-01-01')
    ) AS record_seq
    FROM delivered
)
SELECT *, lead(ingested_at) OVER (PARTITION BY entry_id, line_number ORDER BY record_seq) AS superseded_at
FROM delivered JOIN current_versions USING (record_seq)
