SELECT
    entry_id, line_number, entry_date, entry_timestamp, entity_id, cost_center_id, account_code, account_name,
    financial_statement, financial_class, entry_type, currency_code, amount_local, exchange_rate_to_usd, amount_usd,
    document_reference, description, record_seq, ingested_at, year, month,
    quarter(entry_date)::INT AS quarter,
    dayname(entry_date) AS day_name,
    isodow(entry_date) > 5 AS is_weekend
FROM lines
