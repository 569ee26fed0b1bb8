WITH emptied AS (
    SELECT entity_id, year, account_code, -sum(net) AS booked
    FROM income
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
    HAVING booked <> 0
),
bookings AS (
    SELECT *, false AS is_result FROM emptied
    UNION ALL
    SELECT entity_id, year, (SELECT min(account_code) FROM accounts WHERE subclass = 'RETAINED_EARNINGS'),
        -sum(booked), true
    FROM emptied
    GROUP BY entity_id, year
    HAVING sum(booked) <> 0
)
SELECT
    'CLOSE-' || year || '-' || entity_id AS entry_id,
    row_number() OVER (PARTITION BY entity_id, year ORDER BY is_result, account_code)::INT AS line_number,
    make_date(year, 12, 31) AS entry_date,
    entity_id,
    account_code,
    CASE WHEN booked > 0 THEN 'DEBIT' ELSE 'CREDIT' END AS entry_type,
    abs(booked) AS amount_usd
FROM bookings
