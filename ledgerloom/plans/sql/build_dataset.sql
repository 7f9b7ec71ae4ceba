SELECT user_id, full_name, coalesce(l.ledger_rows, 0) AS ledger_rows, coalesce(l.ledger_rows, 0) AS statement_rows,
       coalesce(l.net_amount, 0)::DECIMAL(28, 2) AS net_amount
FROM (${build_personas})
LEFT JOIN (${stream_ledger_replies}) l USING (user_id)
QUALIFY batch_start = max(batch_start) OVER (PARTITION BY user_id)
