WITH fates AS (
    SELECT
        amount_usd,
        CASE
            WHEN row_number() OVER (PARTITION BY record_seq) > 1 THEN 'REPLAY'
            WHEN record_seq < max(record_seq) OVER (PARTITION BY entry_id, line_number) THEN 'SUPERSEDED'
            WHEN entry_date IS NULL THEN 'BAD_DATE'
            WHEN year(entry_date) NOT BETWEEN 2024 AND 2026 THEN 'OUTSIDE_CALENDAR'
            WHEN a.account_code IS NULL THEN 'UNKNOWN_ACCOUNT'
            ELSE 'REPORTED'
        END AS outcome
    FROM versions AS v
    LEFT JOIN accounts AS a ON a.account_code = v.account_code
)
SELECT outcome, count(fates.outcome) AS row_count, coalesce(sum(amount_usd), 0) AS amount_usd
FROM (SELECT unnest(['REPLAY', 'SUPERSEDED', 'BAD_DATE', 'OUTSIDE_CALENDAR', 'UNKNOWN_ACCOUNT', 'REPORTED']) AS outcome)
LEFT JOIN fates USING (outcome)
GROUP BY outcome
