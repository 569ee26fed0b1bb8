SELECT dimension, orphan_value, count(*) AS line_count, coalesce(sum(amount_usd), 0) AS amount_usd
FROM (
    SELECT 'account' AS dimension, account_code AS orphan_value, amount_usd
    FROM lines ANTI JOIN accounts USING (account_code)
    UNION ALL SELECT 'entity', entity_id, amount_usd FROM lines ANTI JOIN companies USING (entity_id)
    UNION ALL SELECT 'cost_center', cost_center_id, amount_usd FROM lines ANTI JOIN centers USING (cost_center_id)
    UNION ALL SELECT 'calendar', entry_date::VARCHAR, amount_usd FROM lines WHERE year NOT BETWEEN 2024 AND 2026
)
GROUP BY dimension, orphan_value
