SELECT
    entity_name,
    country,
    currency AS functional_currency,
    count(*) AS line_count,
    sum(revenue) AS revenue_usd,
    sum(opex) AS opex_usd,
    string_split(entity_name, ' ')[1] || ' (' || country || ')' AS chart_label
FROM classified
JOIN companies USING (entity_id)
GROUP BY entity_name, country, currency
ORDER BY revenue_usd DESC
