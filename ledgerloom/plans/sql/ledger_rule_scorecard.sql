SELECT *, len(list_filter([volume_ok, duplicates_ok, tuition_ok, income_ok, spending_ok, followups_ok, merchants_ok],
                          lambda passed: NOT passed))::INT AS failed_rules
FROM (
    SELECT user_id, in_band AS volume_ok,
           user_id NOT IN (SELECT user_id FROM (${same_day_duplicates})) AS duplicates_ok,
           user_id NOT IN (SELECT user_id FROM (${tuition_cap}) WHERE over_cap) AS tuition_ok,
           user_id IN (SELECT user_id FROM (${income_alignment}) WHERE aligned) AS income_ok,
           user_id IN (SELECT user_id FROM (${spend_ratio}) WHERE band = 'within') AS spending_ok,
           user_id NOT IN (SELECT user_id FROM (${inflow_followups}) WHERE NOT as_required) AS followups_ok,
           user_id NOT IN (SELECT user_id
               FROM ledger WHERE source_type = 'pos' AND (merchant_name IS NULL OR mcc IS NULL)) AS merchants_ok
    FROM (${volume_check})
)
