WITH footprints AS (
    SELECT
        entry_id,
        list((account_code, moved) ORDER BY account_code) AS footprint,
        list((account_code, -moved) ORDER BY account_code) AS flipped,
        sum(greatest(moved, 0)) AS moved_usd
    FROM (SELECT entry_id, account_code, sum(net) AS moved FROM lines GROUP BY ALL HAVING moved <> 0)
    GROUP BY entry_id
),
entries AS (
    SELECT *
    FROM lines
    JOIN footprints USING (entry_id)
    QUALIFY line_number = min(line_number) OVER (PARTITION BY entry_id)
)
SELECT
    b.entry_id AS reversal_entry_id,
    a.entry_id AS original_entry_id,
    b.moved_usd AS amount_usd,
    (b.entry_date - a.entry_date)::INT AS days_between,
    a.year_month <> b.year_month AS crosses_month
FROM entries AS b
JOIN entries AS a ON a.document = b.first_citation AND a.footprint = b.flipped
WHERE b.first_citation IS DISTINCT FROM b.document
QUALIFY row_number() OVER (PARTITION BY b.entry_id ORDER BY a.entry_id) = 1
