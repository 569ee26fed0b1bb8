SELECT
    entity_id,
    entity_name,
    currency AS functional_currency,
    count(*) AS line_count,
    sum(revenue) AS revenue_usd,
    sum(opex) AS opex_usd,
    round(100 * sum(revenue - cogs - opex) / nullif(sum(revenue), 0), 2)::DECIMAL(18, 2) AS operating_margin_pct
FROM classified
JOIN companies USING (entity_id)
GROUP BY ALL
ORDER BY revenue_usd DESC
