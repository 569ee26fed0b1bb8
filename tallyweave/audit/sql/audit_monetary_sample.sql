WITH population AS (
    SELECT
        'FY' || year AS fiscal_year,
        entry_id,
        line_number,
        amount_usd,
        sum(amount_usd) OVER (PARTITION BY year ORDER BY entry_id, line_number) AS cumulative_usd,
        sum(amount_usd) OVER (PARTITION BY year) AS population_usd
    FROM lines
    WHERE entry_type = 'DEBIT' AND amount_usd > 0 AND year BETWEEN 2024 AND 2026
)
SELECT population.*, count(*)::INT AS hits
FROM population
CROSS JOIN range(1, 101) AS points(k)
WHERE (2 * k - 1) * population_usd > 200 * (cumulative_usd - amount_usd)
    AND (2 * k - 1) * population_usd <= 200 * cumulative_usd
GROUP BY ALL
