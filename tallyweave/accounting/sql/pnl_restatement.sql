WITH at_close AS (
    SELECT v.*
    FROM measured_versions AS v
    JOIN months AS m ON v.ingested_at < m.first_day + INTERVAL 1 MONTH + INTERVAL 5 DAY
    QUALIFY row_number() OVER (PARTITION BY m.first_day, entry_id, line_number ORDER BY record_seq DESC) = 1
        AND v.year_month = m.year_month
),
reported AS (
    SELECT
        year_month,
        sum(-net) FILTER (a.financial_class = 'REVENUE') AS revenue,
        sum(-net) FILTER (a.financial_class IN ('REVENUE', 'COGS', 'EXPENSE')) AS result
    FROM at_close
    JOIN accounts AS a USING (account_code)
    WHERE a.financial_statement = 'INCOME_STATEMENT'
    GROUP BY ALL
),
known_now AS (
    SELECT year_month, sum(revenue) AS revenue, sum(revenue - cogs - opex) AS result FROM income GROUP BY year_month
)
SELECT
    year_month,
    coalesce(reported.revenue, 0) AS reported_revenue_usd,
    coalesce(known_now.revenue, 0) AS current_revenue_usd,
    coalesce(reported.result, 0) AS reported_net_income_usd,
    coalesce(known_now.result, 0) AS current_net_income_usd,
    current_net_income_usd - reported_net_income_usd AS restatement_usd
FROM months
LEFT JOIN reported USING (year_month)
LEFT JOIN known_now USING (year_month)
