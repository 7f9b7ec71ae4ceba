WITH folded AS (
    SELECT user_id,
           CASE WHEN source_type IS NULL THEN '(none)' WHEN list_contains((${_source_types}), source_type)
               THEN source_type
                ELSE '(other)' END AS source,
           CASE WHEN risk_flag IS NULL THEN '(none)' WHEN list_contains((${_risk_flags}), risk_flag) THEN risk_flag
                ELSE '(other)' END AS flag
    FROM ledger
),
counted AS (
    SELECT *, unnest([flag, '(all)']) AS risk_flag FROM (SELECT *, unnest([source, '(all)']) AS source_type FROM folded)
),
grid AS (
    SELECT *, unnest((${_risk_flags}) || ['(none)', '(other)', '(all)']) AS risk_flag
    FROM (SELECT unnest((${_source_types}) || ['(none)', '(other)', '(all)']) AS source_type)
)
SELECT source_type, risk_flag, count(user_id) AS txns, count(DISTINCT user_id) AS users
FROM grid LEFT JOIN counted USING (source_type, risk_flag)
GROUP BY ALL
