SELECT
    lag(number) OVER (ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing,
    number - first_missing AS missing_count
FROM (
    SELECT DISTINCT split_part(entry_id, '-', 3)::BIGINT AS number
    FROM versions
    WHERE regexp_full_match(entry_id, 'GL-[0-9]{4}-[0-9]{1,18}')
)
QUALIFY missing_count > 0
