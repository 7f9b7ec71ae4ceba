SELECT txn_id, m.user_id, amount, party AS counterparty, c.source_type, f.risk_flag,
       coalesce(amount > 0, false) AND f.risk_flag IS NULL
           AND c.source_type IN ('platform', 'agency', 'tuition', 'govt', 'cash_deposit', 'cheque') AS is_income
FROM (${_matched_rows}) m
JOIN (${classify_sources}) c USING (txn_id)
JOIN (${flag_risks}) f USING (txn_id)
