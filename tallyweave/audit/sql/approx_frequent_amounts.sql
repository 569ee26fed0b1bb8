SELECT amount_usd, count(*) AS approx_lines, sum(count(*)) OVER ()::BIGINT AS total_lines
FROM lines
WHERE entry_type = 'DEBIT' AND amount_usd > 0
GROUP BY amount_usd
QUALIFY approx_lines * 1000 >= total_lines
