SELECT
    'FY' || year AS fiscal_year,
    sum(revenue) AS revenue_usd,
    sum(revenue - cogs) AS gross_profit_usd,
    round(100 * gross_profit_usd / nullif(revenue_usd, 0), 1)::DECIMAL(18, 1) AS gross_margin_pct
FROM income
GROUP BY year
