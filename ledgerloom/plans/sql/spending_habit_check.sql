WITH observed AS (
    SELECT user_id, coalesce(trim(lower(party_category), ' '), '(unknown)') AS category, sum(-amount) AS total
    FROM (${_matched_rows})
    WHERE amount < 0 AND currency = 'GBP'
    GROUP BY ALL
),
stated AS (
    SELECT DISTINCT user_id, trim(lower(unnest(expense_behavior.spend_categories)), ' ') AS category, true AS is_stated
    FROM (${_current_personas})
)
SELECT user_id, category, coalesce(is_stated, false) AS declared, coalesce(total, 0)::DECIMAL(28, 2) AS spent,
       spent::DOUBLE / (sum(total) OVER (PARTITION BY user_id))::DOUBLE AS share
FROM observed FULL JOIN stated USING (user_id, category)
WHERE category IS NOT NULL AND user_id IN (SELECT user_id FROM ledger INTERSECT SELECT user_id FROM personas)
