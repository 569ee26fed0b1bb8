SELECT
    entity_id,
    event_ts::DATE AS event_date,
    count(*) FILTER (NOT is_late) AS on_time_events,
    coalesce(sum(amount) FILTER (NOT is_late), 0) AS on_time_usd,
    count(*) FILTER (is_late) AS late_events,
    coalesce(sum(amount) FILTER (is_late), 0) AS late_usd
FROM (
    SELECT *, received_at > event_ts + INTERVAL 48 HOUR AS is_late,
        try_cast(amount_usd::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM events_once
    WHERE event_ts IS NOT NULL
)
GROUP BY ALL
