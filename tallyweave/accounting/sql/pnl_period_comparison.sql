WITH results AS (
    SELECT
        entity_id,
        year_month,
        first_day,
        coalesce(sum(revenue), 0) AS revenue_usd,
        coalesce(sum(revenue - cogs - opex), 0) AS net_income_usd
    FROM (SELECT DISTINCT entity_id FROM income WHERE entity_id IS NOT NULL)
    CROSS JOIN months
    LEFT JOIN income USING (entity_id, year_month)
    GROUP BY ALL
)
SELECT
    *,
    round(100 * (revenue_usd - prior_year_revenue_usd) / nullif(abs(prior_year_revenue_usd), 0), 2)::DECIMAL(18, 2)
        AS revenue_growth_pct
FROM (
    SELECT
        * EXCLUDE (first_day),
        sum(net_income_usd) OVER (PARTITION BY entity_id, year(first_day) ORDER BY first_day) AS ytd_net_income_usd,
        sum(revenue_usd) OVER (PARTITION BY entity_id ORDER BY first_day ROWS 11 PRECEDING) AS trailing_revenue_usd,
        lag(revenue_usd) OVER (PARTITION BY entity_id, month(first_day) ORDER BY first_day) AS prior_year_revenue_usd
    FROM results
)
