WITH legs AS (
    SELECT txn_id, user_id, booked, amount, currency, coalesce(text, '') AS text, party_mcc, c.source_type
    FROM (${_matched_rows}) JOIN (${classify_sources}) c USING (txn_id)
)
SELECT txn_id, user_id,
       CASE WHEN txn_id IN (SELECT unnest([credit_txn_id, debit_txn_id]) FROM (${_mutual_pairs})) THEN 'synthetic_loop'
            WHEN source_type = 'fraud_like' THEN 'fraud_like'
            WHEN source_type = 'p2p' AND currency = 'GBP' AND amount >= 1000 AND NOT regexp_matches(text, 'REF[:/0-9]')
                THEN 'unexplained inflow'
            WHEN contains(text, 'DD') AND regexp_matches(text, 'RETURNED|UNPAID|BOUNCED') THEN 'bounced_dd'
            WHEN contains(text, 'OVERDRAFT') THEN 'overdraft_fee'
            WHEN party_mcc = '7995' THEN 'gambling' END AS risk_flag
FROM legs
