SELECT txn_id, party AS counterparty, party_category AS category,
       coalesce(merchant_name, CASE WHEN party_type = 'pos' THEN party END) AS merchant_name,
       coalesce(mcc, CASE WHEN party_type = 'pos' THEN party_mcc END) AS mcc
FROM (${_matched_rows})
