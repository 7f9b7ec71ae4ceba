-- Every object in a usable ledger reply, typed.
SELECT reply_id, is_latest, item, user_id, position,
       CASE WHEN regexp_full_match(item ->> 'timestamp',
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(try_cast(item ->> 'timestamp' AS TIMESTAMPTZ))) END AS "timestamp",
       CASE WHEN json_type(item, 'amount') = 'DOUBLE' OR regexp_full_match(item ->> 'amount', '[+-]?\d+(\.\d+)?')
            THEN try_cast(item ->> 'amount' AS DECIMAL(18, 2)) END AS amount,
       CASE WHEN json_type(item, 'transaction_type') = 'VARCHAR' THEN item ->> 'transaction_type' END
           AS transaction_type,
       CASE WHEN json_type(item, 'currency') = 'VARCHAR' THEN item ->> 'currency' END AS currency,
       CASE WHEN json_type(item, 'description_raw') = 'VARCHAR' THEN item ->> 'description_raw' END AS description_raw,
       CASE WHEN json_type(item, 'description_cleaned') = 'VARCHAR' THEN item ->> 'description_cleaned' END
           AS description_cleaned,
       CASE WHEN json_type(item, 'merchant_name') = 'VARCHAR' THEN item ->> 'merchant_name' END AS merchant_name,
       CASE WHEN json_type(item, 'mcc') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN item ->> 'mcc' END AS mcc,
       CASE WHEN json_type(item, 'is_income') = 'BOOLEAN' THEN (item ->> 'is_income') = 'true' END AS is_income,
       CASE WHEN json_type(item, 'risk_flag') = 'VARCHAR' THEN item ->> 'risk_flag' END AS risk_flag,
       CASE WHEN json_type(item, 'source_type') = 'VARCHAR' THEN item ->> 'source_type' END AS source_type
FROM (${_elements})
WHERE stage = 'transactions' AND is_object
