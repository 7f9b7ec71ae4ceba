SELECT user_id, sum(income)::DOUBLE / 6 AS average_income,
       sqrt((6 * sum(pence * pence) - sum(pence) * sum(pence)) / 30) / 100 AS deviation,
       100 * deviation / nullif(average_income, 0) AS variance_percent,
       min(income) AS lowest_total, max(income) AS highest_total, (count(*) FILTER (income = 0))::INT AS silent_months
FROM (SELECT *, (income * 100)::HUGEINT AS pence FROM (${monthly_cashflow}))
GROUP BY user_id
