SELECT
    'FY' || year AS fiscal_year,
    sum(revenue) AS revenue_usd,
    sum(cogs) AS cogs_usd,
    revenue_usd - cogs_usd AS gross_profit_usd,
    sum(opex) AS opex_usd,
    gross_profit_usd - opex_usd AS net_income_usd
FROM income
GROUP BY year
ORDER BY year
