SELECT event_id, problem, problem <> 'UNUSUAL_AMOUNT' AS blocks_posting
FROM (
    SELECT
        event_id,
        unnest([
            CASE WHEN event_ts IS NULL OR cents IS NULL OR document_no IS NULL
                OR (rate_to_usd IS NOT NULL AND posted_usd IS NULL) THEN 'MISSING_VALUE' END,
            CASE WHEN NOT entity_listed THEN 'UNKNOWN_ENTITY' END,
            CASE WHEN description_prefix IS NULL THEN 'UNKNOWN_TEMPLATE' END,
            CASE WHEN description_prefix IS NOT NULL AND (debit_account IS NULL OR credit_account IS NULL)
                THEN 'BAD_ACCOUNT' END,
            CASE WHEN entity_listed AND event_ts IS NOT NULL AND rate_to_usd IS NULL THEN 'NO_RATE' END,
            CASE WHEN (amount_usd < amount_range_usd.min_usd OR amount_usd > amount_range_usd.max_usd)
                AND NOT isnan(amount_usd) THEN 'UNUSUAL_AMOUNT' END
        ]) AS problem
    FROM screened
)
WHERE problem IS NOT NULL
