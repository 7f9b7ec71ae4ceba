SELECT txn_id, rule, user_id
FROM (
    SELECT txn_id, user_id, unnest([
        CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
        CASE WHEN amount IS NULL THEN 'amount' END,
        CASE WHEN coalesce(transaction_type, '') NOT IN ('CREDIT', 'DEBIT') THEN 'transaction_type' END,
        CASE WHEN transaction_type = 'CREDIT' AND amount < 0 OR transaction_type = 'DEBIT' AND amount > 0
            THEN 'sign' END,
        CASE WHEN coalesce(currency, '') NOT IN ('GBP', 'USD', 'EUR') THEN 'currency' END,
        CASE WHEN coalesce(description_raw, '') = '' THEN 'description_raw' END,
        CASE WHEN is_income IS NULL THEN 'is_income' END,
        CASE WHEN NOT list_contains((${_risk_flags}), risk_flag) THEN 'risk_flag' END,
        CASE WHEN NOT list_contains((${_source_types}), coalesce(source_type, '')) THEN 'source_type' END,
        CASE WHEN source_type = 'pos' AND coalesce(merchant_name, '') = '' THEN 'merchant_name' END
    ]) AS rule
    FROM ledger
)
WHERE rule IS NOT NULL
