WITH plan AS (
    SELECT 'entity' AS dimension, entity_id AS code, weight FROM companies
    UNION ALL
    SELECT 'event_type', event_type, weight FROM posting_templates
),
seen AS (
    SELECT 'entity' AS dimension, entity_id AS code, event_id FROM events_once
    UNION ALL
    SELECT 'event_type', event_type, event_id FROM events_once
),
cells AS (
    SELECT dimension, plan.code, weight, count(event_id) AS event_count
    FROM plan
    FULL JOIN seen USING (dimension, code)
    GROUP BY ALL
)
SELECT *, actual_share - planned_share AS share_gap
FROM (
    SELECT
        dimension,
        code,
        event_count,
        event_count / nullif(sum(event_count) OVER (PARTITION BY dimension), 0) AS actual_share,
        weight / nullif(sum(weight) OVER (PARTITION BY dimension), 0) AS planned_share
    FROM cells
)
