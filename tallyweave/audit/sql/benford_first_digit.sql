WITH counted AS (
    SELECT entity_id, left(amount_usd::VARCHAR, 1)::INT AS digit
    FROM lines
    WHERE entry_type = 'DEBIT' AND entity_id IS NOT NULL AND amount_usd >= 10
),
shares AS (
    SELECT
        entity_id,
        first_digit::INT AS first_digit,
        count(*) FILTER (digit = first_digit) AS line_count,
        line_count / count(*) AS observed_share,
        log10(1 + 1 / first_digit) AS expected_share
    FROM counted
    CROSS JOIN range(1, 10) AS digits(first_digit)
    GROUP BY entity_id, digits.first_digit
)
SELECT *, avg(abs(observed_share - expected_share)) OVER (PARTITION BY entity_id) AS mean_abs_deviation
FROM shares
