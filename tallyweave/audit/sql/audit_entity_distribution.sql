SELECT entity_id, count(*) AS line_count, coalesce(sum(amount_usd), 0) AS volume_usd
FROM lines
GROUP BY entity_id
