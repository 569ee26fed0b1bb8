SELECT cost_center_name, sum(opex) AS opex_usd
FROM classified
JOIN centers USING (cost_center_id)
GROUP BY ALL
ORDER BY opex_usd DESC
