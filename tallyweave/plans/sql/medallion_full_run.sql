-- The raw layer holds amounts as doubles, so they are cleansed from that form.
WITH stored AS (
    SELECT
        *,
        posted_usd::VARCHAR::DOUBLE::VARCHAR::DECIMAL(18, 2) AS cleansed_usd,
        CASE line_number WHEN 1 THEN cleansed_usd ELSE -cleansed_usd END AS net
    FROM posted_lines
)
SELECT
    'FY' || year(event_ts) AS fiscal_year,
    count(*) AS line_count,
    coalesce(sum(-net) FILTER (financial_class = 'REVENUE'), 0) AS revenue_usd,
    coalesce(sum(net) FILTER (financial_class = 'COGS'), 0) AS cogs_usd,
    revenue_usd - cogs_usd AS gross_profit_usd,
    coalesce(sum(net) FILTER (financial_class = 'EXPENSE'), 0) AS opex_usd,
    gross_profit_usd - opex_usd AS net_income_usd
FROM stored
JOIN accounts USING (account_code)
WHERE financial_statement = 'INCOME_STATEMENT' AND year(event_ts) BETWEEN 2024 AND 2026
GROUP BY year(event_ts)
