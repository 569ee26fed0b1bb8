SELECT
    coalesce(sum(debits), 0) AS debit_usd,
    coalesce(sum(credits), 0) AS credit_usd,
    debit_usd - credit_usd AS difference_usd,
    count(*) AS entry_count,
    count(*) FILTER (abs(debits - credits) > 0.001) AS unbalanced_entries,
    count(*) FILTER (abs(debits - credits) > 0.01) AS unpublishable_entries,
    abs(difference_usd) <= 0.01 AS balanced
FROM (SELECT sum(debit) AS debits, sum(credit) AS credits FROM lines GROUP BY entry_id)
