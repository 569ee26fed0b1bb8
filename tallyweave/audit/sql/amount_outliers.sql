WITH counted AS (
    SELECT * FROM lines WHERE entry_type IN ('DEBIT', 'CREDIT') AND account_code IS NOT NULL AND amount_usd > 0
),
quartiles AS (
    SELECT
        account_code,
        entry_type,
        list(amount_usd ORDER BY amount_usd)[(count(*) + 3) // 4] AS q1_usd,
        list(amount_usd ORDER BY amount_usd)[(3 * count(*) + 3) // 4] AS q3_usd
    FROM counted
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT
    entry_id, line_number, account_code, entry_type, amount_usd, q1_usd, q3_usd,
    q3_usd + 3 * (q3_usd::DECIMAL(28, 2) - q1_usd) AS fence_usd
FROM counted
JOIN quartiles USING (account_code, entry_type)
WHERE amount_usd > fence_usd
