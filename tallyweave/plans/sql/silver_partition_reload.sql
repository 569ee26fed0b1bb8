SELECT year, month, count(*) AS line_count, sum(debit) AS debit_usd, sum(credit) AS credit_usd, reloaded
FROM (
    SELECT *, false AS reloaded FROM lines_at_end_of_2025 WHERE year_month NOT IN ('2025-11', '2025-12')
    UNION ALL
    SELECT *, true FROM lines WHERE year_month IN ('2025-11', '2025-12')
)
GROUP BY ALL
