SELECT *, NULL::BIGINT AS last_change_id FROM accounts WHERE account_code NOT IN (SELECT account_code FROM changes)
UNION ALL
SELECT account_code, account_name, financial_statement, financial_class, subclass, normal_balance, change_id
FROM changes
QUALIFY row_number() OVER (PARTITION BY account_code ORDER BY effective_date DESC, change_id DESC) = 1
    AND change_type <> 'DELETE'
