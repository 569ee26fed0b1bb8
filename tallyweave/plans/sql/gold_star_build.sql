SELECT 'dim_accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL SELECT 'dim_calendar', DATE '2027-01-01' - DATE '2024-01-01'
UNION ALL SELECT 'dim_cost_centers', count(*) FROM centers
UNION ALL SELECT 'dim_entities', count(*) FROM companies
UNION ALL SELECT 'fct_ledger', count(*) FROM lines
ORDER BY table_name
