WITH judged AS (
    SELECT
        entry_id,
        line_number,
        [
            CASE WHEN entry_type IS NULL OR entry_type NOT IN ('DEBIT', 'CREDIT') THEN 'BAD_SIDE' END,
            CASE WHEN coalesce(amount_usd, 0) <= 0 OR coalesce(amount_local, 0) <= 0 THEN 'BAD_AMOUNT' END,
            CASE WHEN entry_timestamp IS NULL THEN 'BAD_TIMESTAMP' END,
            CASE WHEN c.entity_id IS NOT NULL AND currency_code IS DISTINCT FROM c.currency THEN 'WRONG_CURRENCY' END,
            CASE WHEN a.account_code IS NOT NULL AND (
                trim(l.account_name, E' \t\r\n') IS DISTINCT FROM a.account_name
                OR upper(trim(l.financial_statement, E' \t\r\n')) IS DISTINCT FROM a.financial_statement
                OR upper(trim(l.financial_class, E' \t\r\n')) IS DISTINCT FROM a.financial_class
            ) THEN 'STALE_ACCOUNT' END,
            CASE WHEN entry_date <> first_value(entry_date) OVER entry
                OR l.entity_id IS DISTINCT FROM first_value(l.entity_id) OVER entry THEN 'MIXED_ENTRY' END
        ] AS broken
    FROM lines AS l
    LEFT JOIN accounts AS a ON a.account_code = l.account_code
    LEFT JOIN companies AS c ON c.entity_id = l.entity_id
    WINDOW entry AS (PARTITION BY entry_id ORDER BY line_number)
)
SELECT * FROM (SELECT entry_id, line_number, unnest(broken) AS rule_name FROM judged) WHERE rule_name IS NOT NULL
