SELECT
    printf('GL-%04d-%08d', year(event_ts), event_id) AS entry_id,
    line_number,
    event_ts::DATE AS entry_date,
    entity_id,
    cost_center_id,
    account_code,
    entry_type,
    currency AS currency_code,
    amount_local,
    posted_usd AS amount_usd,
    document_reference
FROM posted_lines
