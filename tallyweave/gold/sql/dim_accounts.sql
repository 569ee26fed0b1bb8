SELECT
    md5(account_code) AS account_key,
    *,
    CASE normal_balance WHEN 'DEBIT' THEN 1 WHEN 'CREDIT' THEN -1 ELSE 0 END AS normal_balance_multiplier
FROM accounts
