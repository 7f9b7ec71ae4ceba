SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY booked NULLS LAST, txn_id) AS record_no,
       booked AS "timestamp", amount, nullif(transaction_type, '') AS transaction_type,
       nullif(currency, '') AS currency,
       nullif(description_raw, '') AS description_raw
FROM (${_rows})
