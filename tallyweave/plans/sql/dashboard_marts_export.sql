SELECT
    coalesce(sum(revenue), 0) AS revenue_usd,
    coalesce(sum(cogs), 0) AS cogs_usd,
    coalesce(sum(opex), 0) AS opex_usd,
    revenue_usd - cogs_usd - opex_usd AS net_income_usd,
    round(100 * (revenue_usd - cogs_usd) / nullif(revenue_usd, 0), 1)::DECIMAL(18, 1) AS gross_margin_pct,
    (SELECT count(*) FROM lines) AS line_count,
    (SELECT coalesce(sum(net), 0) FROM lines) AS imbalance_usd
FROM income
