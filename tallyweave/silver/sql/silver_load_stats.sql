SELECT
    (SELECT count(*) FROM journal_lines) AS raw_rows,
    count(*) AS distinct_lines,
    (SELECT count(*) FROM journal_lines) - count(*) AS duplicates_removed,
    count(*) - count(entry_date) AS rejected_lines,
    count(entry_date) AS loaded_lines,
    count(DISTINCT year)::INT AS year_count,
    coalesce(list(DISTINCT year ORDER BY year) FILTER (year IS NOT NULL), []) AS years,
    count(DISTINCT year_month)::INT AS partition_count
FROM latest
