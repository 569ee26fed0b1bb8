SELECT
    entity_id,
    currency_code,
    item_document,
    min(entry_date) AS opened_date,
    (DATE '2026-08-31' - opened_date)::INT AS age_days,
    CASE WHEN age_days > 90 THEN '91+' WHEN age_days > 60 THEN '61-90' WHEN age_days > 30 THEN '31-60' ELSE '0-30' END
        AS age_bucket,
    sum(net_local) AS open_local
FROM (SELECT *, coalesce(first_citation, document) AS item_document FROM classified)
WHERE subclass = 'RECEIVABLES' AND entry_type IN ('DEBIT', 'CREDIT') AND entry_date <= DATE '2026-08-31'
    AND item_document IS NOT NULL
GROUP BY entity_id, currency_code, item_document
HAVING open_local <> 0
