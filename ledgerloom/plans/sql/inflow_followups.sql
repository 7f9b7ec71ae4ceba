SELECT c.txn_id, c.user_id, c.amount, count(d.txn_id) AS followups,
       coalesce(sum(-d.amount) FILTER (d.currency = 'GBP'), 0)::DECIMAL(28, 2) AS outflow,
       count(d.txn_id) IN (2, 3) AS as_required
FROM (${_rows}) c
LEFT JOIN (SELECT * FROM (${_rows}) WHERE amount < 0 AND source_type IN ('atm', 'pos', 'p2p')) d
  ON d.user_id = c.user_id AND d.day BETWEEN c.day + 1 AND c.day + 5
WHERE c.amount > 0 AND c.booked IS NOT NULL AND c.risk_flag IN ('unexplained inflow', 'fraud_like')
GROUP BY ALL
