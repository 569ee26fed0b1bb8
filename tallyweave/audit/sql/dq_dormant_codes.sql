WITH usage AS (
    SELECT 'account' AS dimension, account_code AS code, entry_date FROM accounts LEFT JOIN lines USING (account_code)
    UNION ALL
    SELECT 'entity', entity_id, entry_date FROM companies LEFT JOIN lines USING (entity_id)
    UNION ALL
    SELECT 'cost_center', cost_center_id, entry_date FROM centers LEFT JOIN lines USING (cost_center_id)
)
SELECT
    dimension,
    code,
    count(entry_date) AS line_count,
    max(entry_date) AS last_posting_date,
    (DATE '2026-08-31' - max(entry_date))::INT AS idle_days,
    DATE '2026-08-31' AS as_of_date
FROM usage
GROUP BY dimension, code
HAVING idle_days IS NULL OR idle_days > 90
