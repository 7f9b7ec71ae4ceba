SELECT txn_id, user_id, level::DECIMAL(28, 2) AS balance, level < 0 AS overdrawn,
       level < 0 AND level - amount >= 0 AS breach
FROM (
    SELECT *, coalesce(balance, 0) + sum(amount) OVER (PARTITION BY user_id ORDER BY booked, txn_id) AS level
    FROM (${_rows}) LEFT JOIN opening_balances USING (user_id)
    WHERE currency = 'GBP' AND amount IS NOT NULL AND booked IS NOT NULL
)
