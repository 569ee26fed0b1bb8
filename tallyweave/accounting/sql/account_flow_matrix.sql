WITH counted AS (
    SELECT *, sum(debit) OVER (PARTITION BY entry_id) AS entry_debits
    FROM lines
    WHERE account_code IS NOT NULL AND amount_usd > 0
)
SELECT
    c.account_code AS from_account,
    d.account_code AS to_account,
    sum(c.amount_usd * (d.amount_usd / d.entry_debits)) AS flow_usd,
    count(DISTINCT entry_id) AS entry_count
FROM counted AS c
JOIN counted AS d USING (entry_id)
WHERE c.entry_type = 'CREDIT' AND d.entry_type = 'DEBIT'
GROUP BY ALL
