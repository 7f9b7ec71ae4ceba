-- Round trips among a relation `legs` of ledger rows, by comparing every credit with every debit.
SELECT c.txn_id AS credit_txn_id, d.txn_id AS debit_txn_id, c.user_id, c.amount AS amount_in, -d.amount AS amount_out,
       (epoch_us(d.booked) - epoch_us(c.booked)) // 1000000 AS gap_seconds
FROM legs c
JOIN legs d ON c.user_id = d.user_id AND c.currency = d.currency
WHERE c.amount > 0 AND c.source_type IN ('p2p', 'fraud_like') AND d.amount < 0 AND d.source_type = 'p2p'
  AND d.booked > c.booked AND d.booked <= c.booked + INTERVAL 48 HOUR
  AND abs(c.amount + d.amount)::DECIMAL(28, 2) * 20 <= c.amount
QUALIFY row_number() OVER (PARTITION BY c.txn_id ORDER BY d.booked, d.txn_id) = 1
    AND row_number() OVER (PARTITION BY d.txn_id ORDER BY c.booked DESC, c.txn_id) = 1
