WITH tested AS (
    SELECT 'fct_ledger' AS table_name, 'ledger_line_key' AS column_name,
        entry_id || '-' || line_number AS value FROM lines
    UNION ALL SELECT 'fct_ledger', 'date_key', entry_date::VARCHAR FROM lines
    UNION ALL SELECT 'fct_ledger', 'account_key', account_code FROM lines
    UNION ALL SELECT 'fct_ledger', 'entity_key', entity_id FROM lines
    UNION ALL SELECT 'fct_ledger', 'amount_usd', amount_usd::VARCHAR FROM lines
    UNION ALL SELECT 'dim_accounts', unnest(['account_key', 'account_code']), account_code FROM accounts
    UNION ALL SELECT 'dim_entities', 'entity_key', entity_id FROM companies
    UNION ALL SELECT 'dim_cost_centers', 'cost_center_key', cost_center_id FROM centers
),
occurrences AS (
    SELECT table_name, column_name, value, count(*) AS copies FROM tested GROUP BY ALL
),
checks(table_name, column_name, test_names) AS (
    VALUES
        ('fct_ledger', 'ledger_line_key', ['unique', 'not_null']),
        ('fct_ledger', 'date_key', ['not_null']),
        ('fct_ledger', 'account_key', ['not_null']),
        ('fct_ledger', 'entity_key', ['not_null']),
        ('fct_ledger', 'amount_usd', ['not_null']),
        ('dim_accounts', 'account_key', ['unique', 'not_null']),
        ('dim_accounts', 'account_code', ['unique', 'not_null']),
        ('dim_entities', 'entity_key', ['unique', 'not_null']),
        ('dim_cost_centers', 'cost_center_key', ['unique', 'not_null']),
        ('dim_calendar', 'date_key', ['unique', 'not_null'])
),
results AS (
    SELECT
        table_name,
        column_name,
        test_name,
        CASE test_name
            WHEN 'unique' THEN count(value) FILTER (copies > 1)
            ELSE coalesce(sum(copies) FILTER (value IS NULL), 0)
        END::BIGINT AS failures
    FROM (SELECT table_name, column_name, unnest(test_names) AS test_name FROM checks)
    LEFT JOIN occurrences USING (table_name, column_name)
    GROUP BY table_name, column_name, test_name
    UNION ALL
    SELECT 'fct_ledger', 'amount_usd', 'balanced', (abs(coalesce(sum(net), 0)) > 0.01)::BIGINT FROM lines
)
SELECT *, failures = 0 AS passed FROM results
