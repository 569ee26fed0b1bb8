SELECT 'chart_of_accounts' AS catalog, account_code AS code, account_name AS name,
    * EXCLUDE (account_code, account_name)
FROM accounts
UNION ALL BY NAME
SELECT 'entities' AS catalog, entity_id AS code, entity_name AS name, country, currency, weight FROM companies
UNION ALL BY NAME
SELECT 'cost_centers' AS catalog, cost_center_id AS code, cost_center_name AS name FROM centers
