WITH monthly AS (
    SELECT year_month, currency_code, sum(-net_local) AS revenue_local, sum(-net) AS revenue_usd
    FROM classified
    WHERE financial_class = 'REVENUE' AND year IN (2025, 2026)
        AND net_local IS NOT NULL AND amount_usd IS NOT NULL AND currency_code IS NOT NULL
    GROUP BY ALL
),
year_ago AS (
    SELECT strftime(rate_date + INTERVAL 1 YEAR, '%Y-%m') AS year_month, currency_code, avg(rate_to_usd) AS mean_rate
    FROM fx_rates
    GROUP BY ALL
)
SELECT
    monthly.*,
    CASE WHEN currency_code = 'USD' THEN 1 ELSE mean_rate END AS prior_year_rate,
    revenue_local * prior_year_rate AS constant_revenue_usd
FROM monthly
LEFT JOIN year_ago USING (year_month, currency_code)
