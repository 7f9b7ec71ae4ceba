SELECT r.txn_id, r.user_id, r.amount, p.txn_id AS purchase_txn_id,
       CASE WHEN p.txn_id IS NULL THEN 'none' WHEN -p.amount = r.amount THEN 'full' ELSE 'partial' END AS match_kind
FROM (${_rows}) r
LEFT JOIN (SELECT * FROM (${_rows}) WHERE source_type = 'pos') p
  ON p.user_id = r.user_id AND p.merchant_name = r.merchant_name AND p.currency = r.currency
 AND p.booked BETWEEN r.booked - INTERVAL 720 HOUR AND r.booked AND -p.amount >= r.amount
WHERE r.amount > 0 AND r.source_type = 'refund'
QUALIFY row_number() OVER (PARTITION BY r.txn_id ORDER BY -p.amount = r.amount DESC, p.booked DESC, p.txn_id DESC) = 1
