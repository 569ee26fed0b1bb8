-- Common table expressions for the cleansed ledger and catalogs. Timestamps are plain UTC.
versions AS NOT MATERIALIZED (
    SELECT
        trim(entry_id, E' \t\r\n') AS entry_id,
        line_number,
        CASE WHEN regexp_full_match(j.entry_date, '\d{4}-\d\d-\d\d') AND j.entry_date NOT LIKE '0000%'
            THEN try_cast(j.entry_date AS DATE) END AS entry_date,
        CASE WHEN regexp_full_match(j.entry_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND j.entry_timestamp NOT LIKE '0000%'
            THEN try_cast(j.entry_timestamp AS TIMESTAMP) END AS entry_timestamp,
        trim(entity_id, E' \t\r\n') AS entity_id,
        trim(cost_center_id, E' \t\r\n') AS cost_center_id,
        trim(account_code, E' \t\r\n') AS account_code,
        account_name,
        financial_statement,
        financial_class,
        upper(trim(entry_type, E' \t\r\n')) AS entry_type,
        upper(trim(currency_code, E' \t\r\n')) AS currency_code,
        try_cast(amount_local::VARCHAR AS DECIMAL(18, 2)) AS amount_local,
        exchange_rate_to_usd,
        try_cast(amount_usd::VARCHAR AS DECIMAL(18, 2)) AS amount_usd,
        document_reference,
        description,
        record_seq,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at,
        j.entry_date AS delivered_date
    FROM journal_lines AS j
),
measured_versions AS NOT MATERIALIZED (
    SELECT
        *,
        year(entry_date)::INT AS year,
        month(entry_date)::INT AS month,
        strftime(entry_date, '%Y-%m') AS year_month,
        CASE WHEN entry_type = 'DEBIT' THEN coalesce(amount_usd, 0) ELSE 0 END::DECIMAL(28, 2) AS debit,
        CASE WHEN entry_type = 'CREDIT' THEN coalesce(amount_usd, 0) ELSE 0 END::DECIMAL(28, 2) AS credit,
        debit - credit AS net,
        CASE entry_type WHEN 'DEBIT' THEN amount_local WHEN 'CREDIT' THEN -amount_local END AS net_local,
        trim(document_reference, E' \t\r\n') AS document,
        nullif(regexp_extract(description, 'DOC-[0-9]+-[0-9]+'), '') AS first_citation
    FROM versions
),
latest AS (
    SELECT * FROM measured_versions
    QUALIFY row_number() OVER (PARTITION BY entry_id, line_number ORDER BY record_seq DESC) = 1
),
lines AS (
    SELECT * FROM latest WHERE entry_date IS NOT NULL
),
lines_at_end_of_2025 AS (
    SELECT * FROM measured_versions
    WHERE ingested_at < TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY entry_id, line_number ORDER BY record_seq DESC) = 1
        AND entry_date IS NOT NULL
),
accounts AS (
    SELECT
        trim(account_code, E' \t\r\n') AS account_code,
        trim(account_name, E' \t\r\n') AS account_name,
        upper(trim(COLUMNS('financial_statement|financial_class|subclass|normal_balance'), E' \t\r\n'))
    FROM chart_of_accounts
),
changes AS (
    SELECT DISTINCT
        change_id,
        trim(account_code, E' \t\r\n') AS account_code,
        change_type,
        effective_date,
        trim(account_name, E' \t\r\n') AS account_name,
        upper(trim(COLUMNS('financial_statement|financial_class|subclass|normal_balance'), E' \t\r\n'))
    FROM account_changes
),
companies AS (
    SELECT
        trim(COLUMNS('entity_id|entity_name|country'), E' \t\r\n'),
        upper(trim(currency, E' \t\r\n')) AS currency,
        weight
    FROM entities
),
centers AS (
    SELECT trim(COLUMNS('cost_center_id|cost_center_name'), E' \t\r\n') FROM cost_centers
),
classified AS (
    SELECT
        l.* EXCLUDE (account_name, financial_statement, financial_class),
        a.* EXCLUDE (account_code),
        CASE WHEN a.financial_class = 'REVENUE' THEN -net ELSE 0 END AS revenue,
        CASE WHEN a.financial_class = 'COGS' THEN net ELSE 0 END AS cogs,
        CASE WHEN a.financial_class = 'EXPENSE' THEN net ELSE 0 END AS opex
    FROM lines AS l
    JOIN accounts AS a USING (account_code)
),
income AS (
    SELECT * FROM classified WHERE financial_statement = 'INCOME_STATEMENT' AND year BETWEEN 2024 AND 2026
),
months AS (
    SELECT range::DATE AS first_day, strftime(range, '%Y-%m') AS year_month
    FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 MONTH)
)
