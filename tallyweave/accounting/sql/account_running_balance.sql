SELECT
    entry_id,
    line_number,
    account_code,
    entry_date,
    row_number() OVER account AS line_position,
    net AS net_usd,
    sum(net) OVER account AS running_balance_usd
FROM lines
WHERE account_code IS NOT NULL
WINDOW account AS (PARTITION BY account_code ORDER BY entry_date, entry_id, line_number)
