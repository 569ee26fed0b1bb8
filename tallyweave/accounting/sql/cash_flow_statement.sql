WITH counterparts AS (
    SELECT l.*, coalesce(a.subclass, 'UNCLASSIFIED') AS subclass
    FROM lines AS l
    LEFT JOIN accounts AS a USING (account_code)
    WHERE entry_id IN (SELECT entry_id FROM classified WHERE subclass = 'CASH') AND year BETWEEN 2024 AND 2026
)
SELECT
    'Q' || quarter(entry_date) || '-' || year AS fiscal_quarter,
    subclass,
    CASE WHEN subclass = 'FIXED_ASSETS' THEN 'INVESTING' WHEN subclass IN ('DEBT', 'SHARE_CAPITAL') THEN 'FINANCING'
        ELSE 'OPERATING' END AS activity,
    sum(-net) AS cash_flow_usd,
    count(DISTINCT entry_id) AS entry_count
FROM counterparts
WHERE subclass <> 'CASH'
GROUP BY ALL
