SELECT
    entry_id, line_number, entry_date, entry_timestamp, entity_id, cost_center_id, account_code, entry_type,
    currency_code, amount_local, exchange_rate_to_usd, amount_usd,
    trim(document_reference, ' ') AS document_reference,
    trim(description, ' ') AS description,
    year, month
FROM lines
