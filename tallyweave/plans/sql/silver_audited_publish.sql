WITH typed AS (
    SELECT * REPLACE (try_cast(exchange_rate_to_usd::VARCHAR AS DECIMAL(18, 6)) AS exchange_rate_to_usd) FROM lines
),
admitted AS (
    SELECT entry_id
    FROM typed
    GROUP BY entry_id
    HAVING abs(sum(net)) <= 0.01 AND count(*) = least(
        count(entry_timestamp), count(entity_id), count(cost_center_id), count(account_code), count(account_name),
        count(financial_statement), count(financial_class), count(entry_type), count(currency_code),
        count(amount_local), count(exchange_rate_to_usd), count(amount_usd), count(document_reference)
    )
)
SELECT
    entry_id, line_number, entry_date, entry_timestamp, entity_id, account_code, entry_type, currency_code,
    amount_local, exchange_rate_to_usd, amount_usd, year, month
FROM typed
JOIN admitted USING (entry_id)
