WITH usual AS (
    SELECT merchant_name, first(mcc ORDER BY n DESC, mcc) AS usual_mcc, max(n) / sum(n) AS usual_share
    FROM (SELECT merchant_name, mcc, count(*) AS n FROM ledger WHERE mcc IS NOT NULL GROUP BY ALL)
    GROUP BY merchant_name
)
SELECT txn_id, merchant_name, mcc, usual_mcc, usual_share
FROM ledger JOIN usual USING (merchant_name) WHERE mcc <> usual_mcc
