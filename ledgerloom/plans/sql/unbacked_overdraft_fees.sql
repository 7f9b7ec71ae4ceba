WITH moves AS (
    SELECT *, coalesce(balance, 0) + sum(amount) OVER (PARTITION BY user_id ORDER BY booked, txn_id) - amount AS before
    FROM (${_rows}) LEFT JOIN opening_balances USING (user_id)
    WHERE currency = 'GBP' AND amount IS NOT NULL AND booked IS NOT NULL
)
SELECT txn_id, user_id, booked AS "timestamp", amount, before::DECIMAL(28, 2) AS balance_before,
       (min(before) OVER (PARTITION BY user_id ORDER BY booked, txn_id))::DECIMAL(28, 2) AS lowest_before
FROM moves
QUALIFY amount < 0 AND risk_flag = 'overdraft_fee' AND lowest_before >= 0
