WITH pounds AS (SELECT * FROM (${_rows}) WHERE currency = 'GBP'),
drained AS (
    SELECT c.txn_id, c.user_id, c.amount, d.booked,
           sum(-d.amount) OVER (PARTITION BY c.txn_id ORDER BY d.booked) AS gone
    FROM pounds c
    JOIN pounds d ON d.user_id = c.user_id AND d.booked > c.booked AND d.booked <= c.booked + INTERVAL 120 HOUR
    WHERE c.amount > 0 AND c.risk_flag IN ('unexplained inflow', 'fraud_like')
      AND d.amount < 0 AND d.source_type IN ('atm', 'pos', 'p2p')
)
SELECT txn_id, user_id, amount, min(booked) AS alert_at, min(gone)::DECIMAL(28, 2) AS outflow
FROM drained
WHERE gone * 2 >= amount
GROUP BY ALL
