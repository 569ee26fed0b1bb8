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
    table_format,
    year,
    month,
    count(*) AS line_count,
    count(DISTINCT entry_id) AS entry_count,
    sum(debit) AS debit_usd,
    sum(credit) AS credit_usd,
    sum(exchange_rate_to_usd) AS rate_total,
    max(entry_timestamp) AS last_entry_timestamp,
    count(*) - count(description) AS null_descriptions,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM typed
JOIN admitted USING (entry_id), (VALUES ('parquet'), ('orc')) AS formats(table_format)
GROUP BY ALL
