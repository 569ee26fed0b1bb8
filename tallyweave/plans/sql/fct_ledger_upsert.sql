WITH facts AS (
    SELECT
        *,
        [
            entry_date::VARCHAR, entry_timestamp::VARCHAR, account_code, entity_id, cost_center_id, entry_type,
            currency_code, trim(document_reference, ' '), trim(description, ' '), amount_local::VARCHAR,
            exchange_rate_to_usd::VARCHAR, amount_usd::VARCHAR
        ] AS content
    FROM (SELECT *, false AS is_new FROM lines_at_end_of_2025 UNION ALL SELECT *, true FROM lines)
)
SELECT
    md5(entry_id || '-' || line_number) AS ledger_line_key,
    entry_id,
    line_number,
    CASE WHEN earlier.content IS NULL THEN 'INSERT' WHEN later.content IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS change_type,
    strftime(earlier.entry_date, '%Y%m%d')::INT AS old_date_key,
    strftime(later.entry_date, '%Y%m%d')::INT AS new_date_key,
    earlier.amount_usd AS old_amount_usd,
    later.amount_usd AS new_amount_usd
FROM (SELECT * FROM facts WHERE NOT is_new) AS earlier
FULL JOIN (SELECT * FROM facts WHERE is_new) AS later USING (entry_id, line_number)
WHERE earlier.content IS DISTINCT FROM later.content
