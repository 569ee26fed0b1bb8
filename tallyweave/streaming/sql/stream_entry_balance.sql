WITH known AS (
    SELECT entry_id, moment, arg_max(net, record_seq) AS net
    FROM (SELECT DISTINCT entry_id, ingested_at AS moment FROM versions)
    JOIN measured_versions USING (entry_id)
    WHERE ingested_at <= moment
    GROUP BY entry_id, moment, line_number
),
states AS (
    SELECT entry_id, moment, sum(net) AS balance, lead(moment) OVER (PARTITION BY entry_id ORDER BY moment) AS following
    FROM known
    GROUP BY entry_id, moment
)
SELECT
    entry_id,
    min(moment) FILTER (abs(balance) > 0.01) AS first_unbalanced_at,
    last(following ORDER BY moment) FILTER (abs(balance) > 0.01) AS resolved_at,
    arg_max(balance, moment) AS final_difference_usd
FROM states
GROUP BY entry_id
HAVING first_unbalanced_at IS NOT NULL
