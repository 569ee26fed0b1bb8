WITH fields AS (
    SELECT *
    FROM (
        SELECT DISTINCT
            entry_id, line_number, record_seq, ingested_at, delivered_date AS entry_date, entity_id, cost_center_id,
            account_code, entry_type, currency_code, amount_local::VARCHAR AS amount_local,
            amount_usd::VARCHAR AS amount_usd
        FROM versions
    )
    UNPIVOT INCLUDE NULLS (
        value FOR field_name
        IN (entry_date, entity_id, cost_center_id, account_code, entry_type, currency_code, amount_local, amount_usd)
    )
)
SELECT
    entry_id,
    line_number,
    record_seq,
    lag(record_seq) OVER history AS previous_record_seq,
    ingested_at,
    field_name,
    lag(value) OVER history AS old_value,
    value AS new_value
FROM fields
WINDOW history AS (PARTITION BY entry_id, line_number, field_name ORDER BY record_seq)
QUALIFY previous_record_seq IS NOT NULL AND old_value IS DISTINCT FROM new_value
