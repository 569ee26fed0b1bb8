SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at), 'INVALID_ENTRY_DATE' AS reason
FROM journal_lines
WHERE record_seq IN (SELECT record_seq FROM latest WHERE entry_date IS NULL)
