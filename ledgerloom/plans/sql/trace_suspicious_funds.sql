WITH laid AS (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY user_id, amount > 0 ORDER BY booked, txn_id) AS high,
           high - abs(amount) AS low
    FROM (${_rows})
    WHERE currency = 'GBP' AND amount <> 0 AND booked IS NOT NULL
)
SELECT c.txn_id AS credit_txn_id, d.txn_id AS debit_txn_id, c.user_id,
       (least(c.high, d.high) - greatest(c.low, d.low))::DECIMAL(18, 2) AS funded, d.source_type AS debit_source_type
FROM laid c JOIN laid d ON c.user_id = d.user_id AND c.low < d.high AND d.low < c.high
WHERE c.amount > 0 AND d.amount < 0 AND c.risk_flag IN ('unexplained inflow', 'fraud_like')
