WITH failed AS (
    SELECT 'fct_ledger.ledger_line_key:unique' AS test FROM lines GROUP BY entry_id || '-' || line_number
        HAVING count(*) > 1
    UNION SELECT unnest(['dim_accounts.account_key:unique', 'dim_accounts.account_code:unique']) FROM accounts
        GROUP BY account_code HAVING count(*) > 1
    UNION SELECT 'dim_entities.entity_key:unique' FROM companies GROUP BY entity_id HAVING count(*) > 1
    UNION SELECT 'dim_cost_centers.cost_center_key:unique' FROM centers GROUP BY cost_center_id HAVING count(*) > 1
    UNION SELECT 'fct_ledger.account_key:not_null' FROM lines WHERE account_code IS NULL
    UNION SELECT 'fct_ledger.entity_key:not_null' FROM lines WHERE entity_id IS NULL
    UNION SELECT 'fct_ledger.amount_usd:not_null' FROM lines WHERE amount_usd IS NULL
    UNION SELECT 'fct_ledger.amount_usd:balanced' FROM lines HAVING abs(sum(net)) > 0.01
)
SELECT
    17 AS tests_run,
    (17 - count(*))::INT AS tests_passed,
    coalesce(list(test ORDER BY test), []) AS failed_tests,
    count(*) FILTER (test LIKE '%:balanced') = 0 AS balanced,
    (SELECT coalesce(list_sort(list(DISTINCT currency_code)), []) FROM lines WHERE currency_code != '') AS currencies
FROM failed
