SELECT user_id,
       least(coalesce(sum(amount) FILTER (counts_as_income), 0)::DOUBLE / 6,
             coalesce(sum(amount) FILTER (counts_as_income AND day >= DATE '2025-04-01'),
                 0)::DOUBLE / 3) AS assessed_income,
       coalesce(sum(-amount) FILTER (counts_as_spending AND source_type = 'dd'), 0)::DOUBLE / 6 AS commitments,
       coalesce(sum(-amount) FILTER (counts_as_spending AND source_type IS DISTINCT FROM 'dd'), 0)::DOUBLE / 6
           AS other_spending,
       assessed_income - commitments - other_spending AS disposable,
       coalesce(sum(-amount) FILTER (counts_as_spending AND risk_flag = 'gambling'), 0)::DOUBLE
           / (sum(-amount) FILTER (counts_as_spending))::DOUBLE AS gambling_share,
       coalesce(sum(amount) FILTER (amount > 0 AND currency = 'GBP' AND in_period AND suspicious), 0)::DECIMAL(28, 2)
           AS suspicious_inflow,
       (count(DISTINCT month) FILTER (in_period AND risk_flag IN ('bounced_dd', 'overdraft_fee')))::INT
           AS distress_months
FROM (${_rows})
GROUP BY user_id
