WITH closes AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(ingested_at)) - INTERVAL 1 MONTH, max(ingested_at), INTERVAL 1 MONTH
    )) AS first_day
    FROM versions
),
known AS (
    SELECT first_day, year_month, entry_id, entity_id, cost_center_id, account_code, net
    FROM closes JOIN measured_versions ON ingested_at < first_day + INTERVAL '1 MONTH 5 DAYS'
    QUALIFY row_number() OVER (PARTITION BY first_day, entry_id, line_number ORDER BY record_seq DESC) = 1
),
differences AS (
    SELECT * FROM known
    UNION ALL
    SELECT * REPLACE (first_day + INTERVAL 1 MONTH AS first_day, -net AS net) FROM known
)
SELECT
    strftime(first_day, '%Y-%m') AS posting_month,
    year_month AS original_month,
    entry_id,
    entity_id,
    cost_center_id,
    account_code,
    CASE WHEN sum(net) > 0 THEN 'DEBIT' ELSE 'CREDIT' END AS entry_type,
    abs(sum(net)) AS amount_usd
FROM differences
WHERE posting_month > original_month AND first_day IN (SELECT first_day FROM closes)
GROUP BY ALL
HAVING sum(net) != 0
