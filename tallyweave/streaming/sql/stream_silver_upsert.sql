SELECT
    entry_id, line_number, entry_date, entity_id, cost_center_id, account_code, entry_type, currency_code,
    amount_local, amount_usd, record_seq, year, month
FROM lines
