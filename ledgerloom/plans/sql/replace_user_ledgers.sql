WITH earlier AS (
    SELECT user_id, count(*) AS txns, coalesce(sum(amount) FILTER (currency = 'GBP'), 0) AS net
    FROM ledger GROUP BY user_id
),
regenerated AS (SELECT * FROM (${stream_ledger_replies}) WHERE ledger_rows > 0)
SELECT user_id,
       CASE WHEN ledger_rows IS NULL THEN 'kept' WHEN txns IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       coalesce(txns, 0) AS rows_before, coalesce(ledger_rows, txns) AS rows_after,
       coalesce(net_amount, net)::DECIMAL(28, 2) AS net_after
FROM earlier FULL JOIN regenerated USING (user_id)
