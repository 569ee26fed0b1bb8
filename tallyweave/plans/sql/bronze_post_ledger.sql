SELECT
    printf('GL-%04d-%08d', year(event_ts), entry_number) AS entry_id,
    line_number,
    strftime(event_ts, '%Y-%m-%d') AS entry_date,
    strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS entry_timestamp,
    entity_id,
    cost_center_id,
    account_code,
    account_name,
    financial_statement,
    financial_class,
    entry_type,
    currency AS currency_code,
    amount_local::VARCHAR::DOUBLE AS amount_local,
    rate_to_usd AS exchange_rate_to_usd,
    posted_usd::VARCHAR::DOUBLE AS amount_usd,
    document_reference,
    description_prefix || ' ref: ' || document_reference AS description
FROM posted_lines
JOIN accounts USING (account_code)
