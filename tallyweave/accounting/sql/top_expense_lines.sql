SELECT
    'FY' || year AS fiscal_year,
    cost_center_id,
    row_number() OVER (PARTITION BY year, cost_center_id ORDER BY amount_usd DESC, entry_id, line_number)::INT
        AS line_rank,
    entry_id,
    line_number,
    account_code,
    amount_usd,
    amount_usd / sum(amount_usd) OVER (PARTITION BY year, cost_center_id) AS share_of_center
FROM classified
WHERE entry_type = 'DEBIT' AND financial_class = 'EXPENSE' AND year BETWEEN 2024 AND 2026
    AND amount_usd > 0 AND cost_center_id IS NOT NULL
QUALIFY line_rank <= 10
