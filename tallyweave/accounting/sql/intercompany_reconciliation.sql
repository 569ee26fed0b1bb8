SELECT
    document AS document_reference,
    min(entity_id) FILTER (financial_class = 'ASSET') AS creditor_entity_id,
    min(entity_id) FILTER (financial_class = 'LIABILITY') AS debtor_entity_id,
    coalesce(sum(net) FILTER (financial_class = 'ASSET'), 0) AS due_from_usd,
    coalesce(sum(-net) FILTER (financial_class = 'LIABILITY'), 0) AS due_to_usd,
    due_from_usd - due_to_usd AS difference_usd,
    CASE WHEN count(DISTINCT financial_class) < 2 THEN 'ONE_SIDED' WHEN abs(difference_usd) <= 0.01 THEN 'MATCHED'
        ELSE 'DIFFERENT' END AS status
FROM classified
WHERE subclass = 'INTERCOMPANY' AND financial_class IN ('ASSET', 'LIABILITY') AND document IS NOT NULL
GROUP BY document
