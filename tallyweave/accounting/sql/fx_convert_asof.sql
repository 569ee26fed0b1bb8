SELECT
    entry_id,
    line_number,
    entry_date,
    l.currency_code,
    rate_date,
    (entry_date - rate_date)::INT AS rate_age_days,
    rate_to_usd,
    try_cast(round(amount_local::DECIMAL(28, 2) * rate_to_usd::DECIMAL(18, 10), 2) AS DECIMAL(18, 2)) AS converted_usd
FROM lines AS l
ASOF LEFT JOIN fx_rates AS r ON r.currency_code = l.currency_code AND l.entry_date >= r.rate_date
