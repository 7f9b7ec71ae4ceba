SELECT user_id, income AS total_income,
       (income_streams.average_monthly_income_in_gbp::DECIMAL(28, 2) * 6)::DECIMAL(28, 2) AS expected_income,
       abs(income - expected_income) <= 0.15 * expected_income AS aligned,
       variance_percent AS observed_variance_percent,
       income_streams.monthly_income_variance_in_percent AS declared_variance_percent
FROM (${spend_ratio}) JOIN (${income_profile}) USING (user_id) JOIN (${_current_personas}) USING (user_id)
