SELECT *, spending::DOUBLE / nullif(income, 0)::DOUBLE AS ratio,
       CASE WHEN income = 0 THEN 'no_income' WHEN spending < 0.7 * income THEN 'below'
            WHEN spending > 0.9 * income THEN 'above' ELSE 'within' END AS band
FROM (
    SELECT user_id, coalesce(sum(amount) FILTER (counts_as_income), 0)::DECIMAL(28, 2) AS income,
           coalesce(sum(-amount) FILTER (counts_as_spending), 0)::DECIMAL(28, 2) AS spending
    FROM (${_rows})
    GROUP BY user_id
)
