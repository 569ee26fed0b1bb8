SELECT entry_id, sum(debit) AS debit_usd, sum(credit) AS credit_usd, sum(net) AS difference_usd, count(*) AS line_count
FROM lines
GROUP BY entry_id
