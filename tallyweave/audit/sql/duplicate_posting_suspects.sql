SELECT *, lag(entry_id) OVER alike AS previous_entry_id, (entry_date - lag(entry_date) OVER alike)::INT AS days_apart
FROM (
    SELECT entry_id, entity_id, account_code, currency_code, amount_local, min(entry_date) AS entry_date
    FROM classified
    WHERE entry_type = 'DEBIT' AND financial_class IN ('COGS', 'EXPENSE') AND amount_local > 0
        AND entity_id IS NOT NULL AND currency_code IS NOT NULL
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY entity_id, account_code, currency_code, amount_local ORDER BY entry_date, entry_id)
QUALIFY days_apart <= 7
