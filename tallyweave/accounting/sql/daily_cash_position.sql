WITH cash AS (
    SELECT entity_id, entry_date, sum(debit) AS debit, sum(credit) AS credit
    FROM classified
    WHERE subclass = 'CASH' AND entity_id IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT
        entity_id,
        range::DATE AS balance_date,
        coalesce(sum(debit) FILTER (entry_date = range), 0) AS inflow_usd,
        coalesce(sum(credit) FILTER (entry_date = range), 0) AS outflow_usd,
        coalesce(sum(debit - credit) FILTER (entry_date <= range), 0) AS closing_usd
    FROM cash
    CROSS JOIN range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
    GROUP BY entity_id, range
)
SELECT *, avg(closing_usd) OVER recent AS average_30d_usd, min(closing_usd) OVER recent AS lowest_30d_usd
FROM days
WINDOW recent AS (PARTITION BY entity_id ORDER BY balance_date ROWS 29 PRECEDING)
