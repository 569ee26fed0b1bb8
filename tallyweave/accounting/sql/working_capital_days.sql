WITH quarters AS (
    SELECT first_day, (first_day + INTERVAL 3 MONTH)::DATE AS next_day
    FROM months WHERE month(first_day) IN (1, 4, 7, 10)
),
figures AS (
    SELECT
        entity_id,
        'Q' || quarter(first_day) || '-' || year(first_day) AS fiscal_quarter,
        next_day - first_day AS days,
        coalesce(sum(net) FILTER (subclass = 'RECEIVABLES' AND entry_date < next_day), 0) AS receivables_usd,
        coalesce(sum(net) FILTER (subclass = 'INVENTORY' AND entry_date < next_day), 0) AS inventory_usd,
        coalesce(sum(-net) FILTER (subclass = 'PAYABLES' AND entry_date < next_day), 0) AS payables_usd,
        coalesce(sum(revenue) FILTER (entry_date >= first_day AND entry_date < next_day), 0) AS revenue_usd,
        coalesce(sum(cogs) FILTER (entry_date >= first_day AND entry_date < next_day), 0) AS cogs_usd
    FROM classified, quarters
    WHERE entity_id IS NOT NULL AND year <= 2026
    GROUP BY ALL
)
SELECT
    * EXCLUDE (days),
    CASE WHEN revenue_usd > 0 THEN round(receivables_usd * days / revenue_usd, 1) END::DECIMAL(18, 1)
        AS receivable_days,
    CASE WHEN cogs_usd > 0 THEN round(inventory_usd * days / cogs_usd, 1) END::DECIMAL(18, 1) AS inventory_days,
    CASE WHEN cogs_usd > 0 THEN round(payables_usd * days / cogs_usd, 1) END::DECIMAL(18, 1) AS payable_days,
    receivable_days + inventory_days - payable_days AS cash_cycle_days
FROM figures
