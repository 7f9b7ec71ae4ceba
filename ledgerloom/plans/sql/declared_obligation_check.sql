WITH billed AS (SELECT DISTINCT category FROM counterparties WHERE source_type = 'dd' AND category IS NOT NULL),
keywords AS (
    SELECT 'obligation' AS kind, category AS item, unnest([category, name]) AS keyword
    FROM counterparties JOIN billed USING (category)
    UNION ALL
    SELECT 'stress', item, unnest(words)
    FROM (VALUES ('overdraft', ['overdraft', 'below zero']), ('missed_payments', ['returned', 'bounced', 'misses']),
                 ('borrowing', ['borrow', 'p2p']), ('cash', ['cash']), ('crypto', ['crypto'])) AS stress(item, words)
),
people AS (SELECT * FROM (${_current_personas}) WHERE user_id IN (SELECT user_id FROM ledger)),
entries AS (
    SELECT user_id, 'obligation' AS kind, unnest(expense_behavior.regular_obligations) AS entry FROM people
    UNION ALL
    SELECT user_id, 'stress', unnest(expense_behavior.financial_stress_signals) FROM people
),
stated AS (
    SELECT DISTINCT user_id, e.kind, coalesce(item, '(other)') AS item, true AS is_stated
    FROM entries e LEFT JOIN keywords k ON e.kind = k.kind AND contains(lower(entry), lower(keyword))
    WHERE entry IS NOT NULL
),
evidence AS (
    SELECT user_id, kind, item, count(DISTINCT month)::INT AS n
    FROM (${_matched_rows}), (SELECT DISTINCT kind, item FROM keywords)
    WHERE user_id IN (SELECT user_id FROM people)
      AND CASE WHEN kind = 'obligation' THEN amount < 0 AND party_category = item
               WHEN item = 'overdraft' THEN risk_flag = 'overdraft_fee'
               WHEN item = 'missed_payments' THEN risk_flag = 'bounced_dd'
               WHEN item = 'borrowing' THEN amount > 0 AND source_type = 'p2p'
               WHEN item = 'cash' THEN source_type = 'cash_deposit'
               ELSE party_category = 'crypto' END
    GROUP BY ALL
)
SELECT user_id, kind, item, coalesce(is_stated, false) AS declared,
       CASE WHEN item <> '(other)' THEN coalesce(n, 0) END AS "months",
       "months" >= CASE kind WHEN 'obligation' THEN 3 ELSE 1 END AS observed
FROM stated FULL JOIN evidence USING (user_id, kind, item)
WHERE declared OR observed
