SELECT entry_type, sum(amount_usd) AS total_usd, count(*) AS total_lines
FROM lines
GROUP BY entry_type
