SELECT r.user_id, r.reply_id, count(t.position) AS ledger_rows,
       coalesce(sum(t.amount) FILTER (t.currency = 'GBP'), 0)::DECIMAL(28, 2) AS net_amount
FROM (${_replies}) r
LEFT JOIN (${_reply_transactions}) t USING (reply_id)
WHERE r.stage = 'transactions' AND r.is_latest
GROUP BY ALL
