SELECT
    entity_id,
    year_month,
    count(*) AS line_count,
    count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(debit) FILTER (is_late), 0) AS late_usd,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_days,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_days,
    max(lag) AS max_lag_days
FROM (
    SELECT *, (ingested_at::DATE - entry_date)::INT AS lag,
        ingested_at >= last_day(entry_date) + INTERVAL 6 DAY AS is_late
    FROM lines
)
GROUP BY entity_id, year_month
