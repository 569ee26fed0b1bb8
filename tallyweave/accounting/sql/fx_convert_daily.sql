SELECT
    entry_id,
    line_number,
    entry_date,
    l.currency_code,
    amount_local,
    rate_to_usd,
    try_cast(round(amount_local::DECIMAL(28, 2) * rate_to_usd::DECIMAL(18, 10), 2) AS DECIMAL(18, 2)) AS converted_usd,
    amount_usd AS booked_usd,
    booked_usd - converted_usd AS difference_usd,
    CASE WHEN rate_to_usd IS NULL THEN 'NO_RATE' WHEN difference_usd IS NULL THEN 'NO_AMOUNT'
        WHEN abs(difference_usd) > 0.01 THEN 'DIFFERENT' ELSE 'OK' END AS status
FROM lines AS l
LEFT JOIN fx_rates AS r ON r.currency_code = l.currency_code AND r.rate_date = l.entry_date
