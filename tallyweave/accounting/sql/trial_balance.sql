WITH movements AS (
    SELECT entity_id, account_code, year_month AS posted, sum(debit) AS debit, sum(credit) AS credit
    FROM lines
    GROUP BY ALL
)
SELECT
    entity_id,
    account_code,
    year_month,
    coalesce(sum(debit - credit) FILTER (posted < year_month), 0) AS opening_usd,
    coalesce(sum(debit) FILTER (posted = year_month), 0) AS debit_usd,
    coalesce(sum(credit) FILTER (posted = year_month), 0) AS credit_usd,
    sum(debit - credit) AS closing_usd
FROM movements
JOIN months ON posted <= year_month
GROUP BY ALL
