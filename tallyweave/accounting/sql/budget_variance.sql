WITH items AS (
    SELECT
        trim(COLUMNS('entity_id|cost_center_id|account_code'), E' \t\r\n'),
        strftime(budget_month, '%Y-%m') AS year_month,
        try_cast(amount_usd::VARCHAR AS DECIMAL(18, 2)) AS planned
    FROM budget_lines
    QUALIFY row_number() OVER (PARTITION BY budget_item_id ORDER BY revision DESC) = 1
),
amounts AS (
    SELECT cost_center_id, account_code, year_month, planned FROM items
    UNION ALL BY NAME
    SELECT cost_center_id, account_code, year_month, net, NOT EXISTS (
        SELECT 1 FROM items AS i
        WHERE i.entity_id IS NOT DISTINCT FROM l.entity_id AND i.cost_center_id IS NOT DISTINCT FROM l.cost_center_id
            AND i.account_code = l.account_code AND i.year_month = l.year_month
    ) AS unplanned
    FROM lines AS l
)
SELECT
    cost_center_id,
    year_month,
    coalesce(sum(net), 0) AS actual_usd,
    coalesce(sum(planned), 0) AS budget_usd,
    actual_usd - budget_usd AS variance_usd,
    sign(variance_usd) * (
        ((abs(variance_usd) * 2000000)::HUGEINT + (abs(budget_usd) * 100)::HUGEINT)
        // nullif((abs(budget_usd) * 200)::HUGEINT, 0)
    ) * 0.01 AS variance_pct,
    sum(coalesce(sum(net), 0) - coalesce(sum(planned), 0))
        OVER (PARTITION BY cost_center_id, left(year_month, 4) ORDER BY year_month) AS ytd_variance_usd,
    coalesce(sum(net) FILTER (unplanned), 0) AS unbudgeted_usd
FROM amounts JOIN accounts USING (account_code)
WHERE financial_class = 'EXPENSE' AND year_month BETWEEN '2024-01' AND '2026-12'
GROUP BY cost_center_id, year_month
