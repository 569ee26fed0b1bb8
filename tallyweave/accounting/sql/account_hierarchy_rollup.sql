SELECT
    'FY' || year AS fiscal_year,
    array_to_string(segments[:level], '.') AS node_code,
    level::INT AS node_level,
    CASE WHEN level > 1 THEN array_to_string(segments[:level - 1], '.') END AS parent_code,
    count(DISTINCT account_code) AS account_count,
    count(*) AS line_count,
    sum(debit) AS debit_usd,
    sum(credit) AS credit_usd
FROM (
    SELECT *, unnest(generate_series(1, len(segments))) AS level
    FROM (SELECT *, string_split(account_code, '.') AS segments FROM classified WHERE year BETWEEN 2024 AND 2026)
)
GROUP BY ALL
