SELECT
    CASE grouping(entity_id, year_month) WHEN 0 THEN 'MONTH' WHEN 1 THEN 'ENTITY' ELSE 'LEDGER' END AS scope,
    entity_id,
    year_month,
    coalesce(sum(debit), 0) AS debit_usd,
    coalesce(sum(credit), 0) AS credit_usd,
    debit_usd - credit_usd AS difference_usd,
    abs(difference_usd) <= 0.01 AS balanced
FROM lines
GROUP BY ROLLUP (entity_id, year_month)
