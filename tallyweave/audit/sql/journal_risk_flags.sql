WITH entries AS (
    SELECT *, sum(debit) OVER (PARTITION BY entry_id) AS debit_usd
    FROM lines
    QUALIFY line_number = min(line_number) OVER (PARTITION BY entry_id)
)
SELECT
    entry_id,
    entry_date,
    debit_usd,
    isodow(entry_date) > 5 AS on_weekend,
    coalesce(hour(entry_timestamp) NOT BETWEEN 6 AND 21, false) AS at_night,
    coalesce(entry_timestamp::DATE - entry_date > 5, false) AS backdated,
    debit_usd > 0 AND debit_usd % 1000 = 0 AS round_amount,
    coalesce(trim(description, E' \t\r\n'), '') = '' AS no_description,
    on_weekend::INT + at_night::INT + backdated::INT + round_amount::INT + no_description::INT AS flag_count
FROM entries
WHERE flag_count > 0
