WITH entries AS (
    SELECT
        entry_id,
        sum(net) AS difference_usd,
        count(*) > least(
            count(entry_timestamp), count(entity_id), count(cost_center_id), count(account_code), count(account_name),
            count(financial_statement), count(financial_class), count(entry_type), count(currency_code),
            count(amount_local), count(amount_usd), count(document_reference),
            count(try_cast(exchange_rate_to_usd AS DECIMAL(18, 6)))
        ) AS incomplete
    FROM lines
    GROUP BY entry_id
)
SELECT entry_id, 'UNBALANCED' AS reason, difference_usd FROM entries WHERE abs(difference_usd) > 0.01
UNION ALL
SELECT entry_id, 'MISSING_VALUE', difference_usd FROM entries WHERE incomplete
