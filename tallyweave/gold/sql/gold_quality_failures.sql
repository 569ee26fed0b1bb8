WITH fact AS (
    SELECT md5(entry_id || '-' || line_number) AS row_key, * FROM lines
),
keys AS (
    SELECT 'fct_ledger' AS table_name, 'ledger_line_key' AS column_name, row_key FROM fact
    UNION ALL SELECT 'dim_accounts', 'account_key', md5(account_code) FROM accounts
    UNION ALL SELECT 'dim_accounts', 'account_code', account_code FROM accounts
    UNION ALL SELECT 'dim_entities', 'entity_key', md5(entity_id) FROM companies
    UNION ALL SELECT 'dim_cost_centers', 'cost_center_key', md5(cost_center_id) FROM centers
)
SELECT table_name, column_name, 'unique' AS test_name, row_key AS finding FROM keys GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'fct_ledger', 'account_key', 'not_null', row_key FROM fact WHERE account_code IS NULL
UNION ALL SELECT 'fct_ledger', 'entity_key', 'not_null', row_key FROM fact WHERE entity_id IS NULL
UNION ALL SELECT 'fct_ledger', 'amount_usd', 'not_null', row_key FROM fact WHERE amount_usd IS NULL
UNION ALL SELECT 'fct_ledger', 'amount_usd', 'balanced', sum(net)::VARCHAR FROM fact HAVING abs(sum(net)) > 0.01
