WITH tidied AS (
    SELECT *, upper(trim(currency, ' ')) AS c, lower(trim(source_type, ' ')) AS s, lower(trim(risk_flag, ' ')) AS f
    FROM ledger
),
mended AS (
    SELECT *,
           CASE WHEN amount > 0 THEN 'CREDIT' WHEN amount < 0 THEN 'DEBIT' END AS new_type,
           CASE WHEN c = '£' THEN 'GBP' WHEN c IN ('GBP', 'USD', 'EUR') THEN c END AS new_currency,
           CASE WHEN list_contains(${_source_types}, s) THEN s END AS new_source,
           CASE WHEN f = 'unexplained_inflow' THEN 'unexplained inflow'
                WHEN list_contains(${_risk_flags}, f) THEN f END AS new_flag,
           CASE WHEN amount < 0 THEN false ELSE is_income END AS new_income
    FROM tidied
)
SELECT txn_id, new_type AS transaction_type, new_currency AS currency, new_source AS source_type,
       new_flag AS risk_flag, new_income AS is_income,
       (new_type IS DISTINCT FROM m.transaction_type)::INT + (new_currency IS DISTINCT FROM m.currency)::INT
       + (new_source IS DISTINCT FROM m.source_type)::INT + (new_flag IS DISTINCT FROM m.risk_flag)::INT
       + (new_income IS DISTINCT FROM m.is_income)::INT AS changes,
       CASE WHEN "timestamp" IS NULL THEN 'bad_timestamp'
            WHEN coalesce(amount, 0) = 0 THEN 'bad_amount'
            WHEN new_currency IS NULL THEN 'bad_currency'
            WHEN txn_id > min(txn_id) OVER (PARTITION BY user_id, "timestamp", amount, new_currency, description_raw)
                THEN 'repeat'
            ELSE 'kept' END AS outcome
FROM mended m
