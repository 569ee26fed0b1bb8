SELECT
    entry_id,
    sum(debit) AS debit_usd,
    sum(credit) AS credit_usd,
    sum(net) AS difference_usd,
    count(*) AS line_count,
    abs(difference_usd) > 0.01 AS blocks_publish
FROM lines
GROUP BY entry_id
HAVING abs(difference_usd) > 0.001
