SELECT
    entity_id,
    year_month,
    count(*) AS line_count,
    sum(revenue) AS revenue_usd,
    sum(cogs) AS cogs_usd,
    sum(opex) AS opex_usd,
    sum(revenue - cogs - opex) AS net_income_usd
FROM income
GROUP BY ALL
