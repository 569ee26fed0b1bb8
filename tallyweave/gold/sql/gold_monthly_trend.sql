SELECT year, month, year_month, sum(revenue) AS revenue_usd, sum(opex) AS opex_usd
FROM income
GROUP BY ALL
ORDER BY year, month
