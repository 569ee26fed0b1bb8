WITH states AS (
    SELECT *, true AS present, NULL::DATE AS since FROM accounts
    UNION ALL
    SELECT
        account_code, account_name, financial_statement, financial_class, subclass, normal_balance,
        change_type <> 'DELETE', effective_date
    FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY account_code, effective_date)
),
islands AS (
    SELECT
        *,
        lead(since) OVER timeline AS until,
        row_number() OVER timeline AS position,
        position - row_number() OVER (
            PARTITION BY account_code, present, account_name,
                financial_statement, financial_class, subclass, normal_balance
            ORDER BY since NULLS FIRST
        ) AS island
    FROM states
    WINDOW timeline AS (PARTITION BY account_code ORDER BY since NULLS FIRST)
)
SELECT
    account_code,
    row_number() OVER (PARTITION BY account_code ORDER BY min(position))::INT AS version_no,
    account_name, financial_statement, financial_class, subclass, normal_balance,
    first(since ORDER BY position) AS valid_from,
    last(until ORDER BY position) AS valid_to,
    valid_to IS NULL AS is_current
FROM islands
WHERE present
GROUP BY account_code, island, account_name, financial_statement, financial_class, subclass, normal_balance
