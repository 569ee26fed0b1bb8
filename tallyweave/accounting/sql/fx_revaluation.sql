WITH balances AS (
    SELECT
        make_date(year_end, 12, 31) AS closing_date,
        entity_id,
        account_code,
        currency_code,
        sum(net_local) AS balance_local,
        sum(net) AS booked_usd
    FROM classified
    JOIN range(2024, 2027) AS years(year_end) ON year <= year_end
    WHERE net_local IS NOT NULL AND amount_usd IS NOT NULL AND currency_code <> 'USD'
        AND subclass IN ('CASH', 'RECEIVABLES', 'PAYABLES', 'DEBT', 'INTERCOMPANY')
    GROUP BY ALL
)
SELECT
    b.*,
    rate_to_usd AS closing_rate,
    round(balance_local * rate_to_usd::DECIMAL(18, 10), 2) AS revalued_usd,
    revalued_usd - booked_usd AS gain_usd
FROM balances AS b
ASOF LEFT JOIN fx_rates AS r ON r.currency_code = b.currency_code AND b.closing_date >= r.rate_date
