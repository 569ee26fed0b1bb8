WITH items AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY entity_id, account_code, currency_code) AS book,
        sum(amount_local) OVER (
            PARTITION BY entity_id, account_code, currency_code, entry_type ORDER BY entry_date, entry_id, line_number
        ) AS stop,
        stop - amount_local AS start
    FROM classified
    WHERE subclass = 'PAYABLES' AND amount_local > 0
),
bills AS (SELECT * FROM items WHERE entry_type = 'CREDIT'),
payments AS (SELECT * FROM items WHERE entry_type = 'DEBIT')
SELECT
    b.entry_id AS bill_entry_id,
    b.line_number AS bill_line_number,
    p.entry_id AS payment_entry_id,
    p.line_number AS payment_line_number,
    b.entity_id,
    b.account_code,
    b.currency_code,
    least(b.stop, p.stop) - greatest(b.start, p.start) AS applied_local,
    (p.entry_date - b.entry_date)::INT AS days_to_pay
FROM bills AS b
JOIN payments AS p ON p.book = b.book AND p.start < b.stop AND b.start < p.stop
UNION ALL
SELECT entry_id, line_number, NULL, NULL, entity_id, account_code, currency_code, stop - greatest(start, paid), NULL
FROM bills
LEFT JOIN (SELECT book, sum(amount_local) AS paid FROM payments GROUP BY book) USING (book)
WHERE stop > coalesce(paid, 0)
