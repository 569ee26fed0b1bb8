WITH entries AS (
    SELECT
        coalesce(sum(try_cast(amount_usd::VARCHAR AS DECIMAL(18, 2))) FILTER (entry_type = 'DEBIT'), 0) AS debit,
        coalesce(sum(try_cast(amount_usd::VARCHAR AS DECIMAL(18, 2))) FILTER (entry_type = 'CREDIT'), 0) AS credit
    FROM journal_lines
    GROUP BY entry_id
),
totals AS (
    SELECT
        coalesce(sum(debit), 0) AS total_debit_usd,
        coalesce(sum(credit), 0) AS total_credit_usd,
        total_debit_usd - total_credit_usd AS difference_usd,
        count(*) AS entry_count,
        count(*) FILTER (abs(debit - credit) > 0.001) AS unbalanced_entries
    FROM entries
),
cells AS (
    SELECT value
    FROM (SELECT COLUMNS(* EXCLUDE (record_seq, ingested_at))::VARCHAR FROM journal_lines)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT *, difference_usd = 0 AND unbalanced_entries = 0 AND null_values = 0 AS passed
FROM (SELECT *, (SELECT count(*) FROM cells WHERE value IS NULL) AS null_values FROM totals)
