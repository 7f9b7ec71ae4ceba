WITH answers AS (
    SELECT reply_id, request_id, completed_at FROM persona_replies WHERE error IS NULL
    UNION ALL
    SELECT reply_id, request_id, completed_at FROM ledger_replies WHERE error IS NULL
)
SELECT q.request_id, CASE WHEN a.reply_id IS NULL THEN 'pending' ELSE 'cached' END AS status, a.reply_id,
       make_timestamp(epoch_us(a.completed_at)) AS completed_at
FROM model_requests q
LEFT JOIN (SELECT * FROM answers JOIN model_requests USING (request_id)) a
  ON a.messages IS NOT DISTINCT FROM q.messages AND a.model IS NOT DISTINCT FROM q.model
 AND a.temperature IS NOT DISTINCT FROM q.temperature AND a.max_tokens IS NOT DISTINCT FROM q.max_tokens
 AND a.request_id <> q.request_id AND epoch_us(q.requested_at) - epoch_us(a.completed_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY a.completed_at DESC, a.reply_id DESC) = 1
