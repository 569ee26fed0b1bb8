WITH states AS (
    SELECT account_code, financial_statement, financial_class, 'UPSERT' AS change_type,
        DATE '0001-01-01' AS since, 0 AS change_id
    FROM accounts
    UNION ALL
    SELECT account_code, financial_statement, financial_class, change_type, effective_date, change_id FROM changes
),
as_classified AS (
    SELECT l.year, l.net, s.*
    FROM lines AS l
    JOIN states AS s ON s.account_code = l.account_code AND s.since <= l.entry_date
    QUALIFY row_number() OVER (PARTITION BY entry_id, line_number ORDER BY since DESC, change_id DESC) = 1
)
SELECT
    'FY' || year AS fiscal_year,
    coalesce(sum(-net) FILTER (financial_class = 'REVENUE'), 0) AS revenue_usd,
    coalesce(sum(net) FILTER (financial_class = 'COGS'), 0) AS cogs_usd,
    revenue_usd - cogs_usd AS gross_profit_usd,
    coalesce(sum(net) FILTER (financial_class = 'EXPENSE'), 0) AS opex_usd,
    gross_profit_usd - opex_usd AS net_income_usd
FROM as_classified
WHERE change_type <> 'DELETE' AND financial_statement = 'INCOME_STATEMENT' AND year BETWEEN 2024 AND 2026
GROUP BY year
