WITH invoices AS (
    SELECT document, min(entry_date) AS invoice_date, coalesce(sum(amount_local), 0) AS billed_local
    FROM classified
    WHERE subclass = 'RECEIVABLES' AND entry_type = 'DEBIT' AND document IS NOT NULL
    GROUP BY document
)
SELECT
    i.document AS document_reference,
    invoice_date,
    billed_local,
    count(r.entry_id) AS receipt_lines,
    coalesce(sum(r.amount_local), 0) AS collected_local,
    max(r.entry_date) AS last_receipt_date,
    collected_local >= billed_local AS settled
FROM invoices AS i
LEFT JOIN (SELECT * FROM classified WHERE subclass = 'RECEIVABLES' AND entry_type = 'CREDIT') AS r
    ON r.first_citation = i.document AND r.entry_date - invoice_date BETWEEN 0 AND 90
GROUP BY i.document, invoice_date, billed_local
