-- Common table expressions for business events with their lookups, and the lines that they post.
events_once AS (
    SELECT DISTINCT
        event_id,
        make_timestamp(epoch_us(event_ts)) AS event_ts,
        trim(entity_id, E' \t\r\n') AS entity_id,
        trim(event_type, E' \t\r\n') AS event_type,
        amount_usd,
        document_no,
        make_timestamp(epoch_us(received_at)) AS received_at
    FROM business_events
),
usable_accounts AS (
    SELECT * FROM accounts
    WHERE account_name IS NOT NULL AND financial_statement IS NOT NULL AND financial_class IS NOT NULL
),
screened AS (
    SELECT
        e.*,
        c.entity_id IS NOT NULL AS entity_listed,
        c.currency,
        t.description_prefix,
        t.cost_center_id,
        t.amount_range_usd,
        dr.account_code AS debit_account,
        cr.account_code AS credit_account,
        r.rate_to_usd,
        (try_cast(e.amount_usd::VARCHAR AS DECIMAL(18, 2))::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
        (r.rate_to_usd::DECIMAL(28, 10) * 10000000000)::HUGEINT AS rate_units,
        sign(cents) * ((2 * abs(cents) * 10000000000 + rate_units) // (2 * rate_units)) AS local_cents,
        try_cast(local_cents * 0.01 AS DECIMAL(18, 2)) AS amount_local,
        try_cast(round(amount_local::DECIMAL(28, 2) * r.rate_to_usd::DECIMAL(18, 10), 2) AS DECIMAL(18, 2))
            AS posted_usd
    FROM events_once AS e
    LEFT JOIN companies AS c ON c.entity_id = e.entity_id
    LEFT JOIN posting_templates AS t ON t.event_type = e.event_type
    LEFT JOIN usable_accounts AS dr ON dr.account_code = t.lines[1].account_code
    LEFT JOIN usable_accounts AS cr ON cr.account_code = t.lines[2].account_code
    LEFT JOIN fx_rates AS r ON r.currency_code = c.currency AND r.rate_date = e.event_ts::DATE
),
posted_events AS (
    SELECT
        *,
        row_number() OVER (ORDER BY event_ts, event_id) AS entry_number,
        'DOC-' || strftime(event_ts, '%y%m') || '-' || document_no AS document_reference
    FROM screened
    WHERE posted_usd IS NOT NULL AND document_no IS NOT NULL
        AND debit_account IS NOT NULL AND credit_account IS NOT NULL
),
posted_lines AS (
    SELECT *, 1 AS line_number, 'DEBIT' AS entry_type, debit_account AS account_code FROM posted_events
    UNION ALL
    SELECT *, 2, 'CREDIT', credit_account FROM posted_events
)
