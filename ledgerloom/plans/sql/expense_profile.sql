SELECT user_id,
       coalesce(string_agg(DISTINCT party_category, '|' ORDER BY party_category) FILTER (amount < 0), '')
           AS spend_categories,
       coalesce(string_agg(DISTINCT party, '|' ORDER BY party) FILTER (paid_months >= 3), '') AS regular_obligations,
       coalesce(string_agg(DISTINCT risk_flag, '|' ORDER BY risk_flag)
                FILTER (risk_flag IN ('bounced_dd', 'gambling', 'overdraft_fee')), '') AS financial_stress_signals
FROM (
    SELECT *, count(DISTINCT CASE WHEN amount < 0 AND party_type = 'dd' THEN month END)
               OVER (PARTITION BY user_id, party) AS paid_months
    FROM (${_matched_rows})
)
GROUP BY user_id
