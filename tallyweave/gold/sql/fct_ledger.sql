SELECT
    md5(entry_id || '-' || line_number) AS ledger_line_key,
    strftime(entry_date, '%Y%m%d')::INT AS date_key,
    md5(account_code) AS account_key,
    md5(entity_id) AS entity_key,
    md5(cost_center_id) AS cost_center_key,
    entry_id,
    line_number,
    entry_date,
    entry_timestamp,
    trim(document_reference, ' ') AS document_reference,
    entry_type,
    currency_code,
    trim(description, ' ') AS description,
    amount_local,
    exchange_rate_to_usd,
    amount_usd,
    CASE WHEN entry_type = 'DEBIT' THEN amount_usd ELSE 0 END AS debit_amount_usd,
    CASE WHEN entry_type = 'CREDIT' THEN amount_usd ELSE 0 END AS credit_amount_usd,
    CASE WHEN entry_type = 'DEBIT' THEN amount_usd ELSE -amount_usd END AS net_debit_credit_usd
FROM lines
