SELECT
    grouping(fiscal_year, entity_id, cost_center_id)::INT AS total_mask,
    fiscal_year,
    entity_id,
    cost_center_id,
    sum(revenue) AS revenue_usd,
    sum(cogs) AS cogs_usd,
    sum(opex) AS opex_usd,
    sum(revenue - cogs - opex) AS net_income_usd
FROM (SELECT *, 'FY' || year AS fiscal_year FROM income)
GROUP BY CUBE (fiscal_year, entity_id, cost_center_id)
HAVING count(*) > 0
