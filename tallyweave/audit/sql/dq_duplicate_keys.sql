SELECT
    entry_id,
    line_number,
    count(*) AS row_count,
    count(DISTINCT v.record_seq) AS version_count,
    kept.record_seq AS kept_record_seq,
    min(v.ingested_at) AS first_ingested_at,
    max(v.ingested_at) AS last_ingested_at,
    bool_or(v.record_seq < kept.record_seq AND v.ingested_at > kept.ingested_at) AS out_of_order
FROM versions AS v
JOIN latest AS kept USING (entry_id, line_number)
GROUP BY ALL
HAVING count(*) > 1
