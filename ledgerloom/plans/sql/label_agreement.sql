WITH pairs AS (
    SELECT unnest(['source_type', 'risk_flag', 'is_income']) AS label,
           unnest([g.source_type, g.risk_flag, g.is_income::VARCHAR]) AS given,
           unnest([d.source_type, d.risk_flag, d.is_income::VARCHAR]) AS derived
    FROM ledger g JOIN (${label_statements}) d USING (txn_id)
)
SELECT *, txns / sum(txns) OVER (PARTITION BY label, given_value) AS share_of_given,
       txns / sum(txns) OVER (PARTITION BY label, derived_value) AS share_of_derived
FROM (
    SELECT label, coalesce(given, '(none)') AS given_value, coalesce(derived, '(none)') AS derived_value,
           count(*) AS txns
    FROM pairs
    GROUP BY ALL
)
