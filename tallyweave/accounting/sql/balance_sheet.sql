WITH postings AS (
    SELECT year, account_code, financial_class, subclass, normal_balance, net
    FROM classified WHERE financial_statement = 'BALANCE_SHEET'
    UNION ALL
    SELECT year, 'EARNINGS', 'EQUITY', NULL, 'CREDIT', net
    FROM (SELECT year, net FROM classified WHERE financial_statement = 'INCOME_STATEMENT' UNION ALL SELECT 2024, 0)
)
SELECT
    'FY' || year_end AS fiscal_year,
    account_code,
    financial_class,
    subclass,
    sum(net) AS net_usd,
    CASE normal_balance WHEN 'DEBIT' THEN net_usd WHEN 'CREDIT' THEN -net_usd ELSE 0 END AS balance_usd,
    balance_usd < 0 AS is_abnormal
FROM postings
JOIN range(2024, 2027) AS years(year_end) ON year <= year_end
GROUP BY year_end, account_code, financial_class, subclass, normal_balance
