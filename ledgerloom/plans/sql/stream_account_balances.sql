WITH closes AS (
    SELECT *, coalesce(balance, 0) + sum(amount) OVER (PARTITION BY user_id ORDER BY day) AS level
    FROM (${_rows}) LEFT JOIN opening_balances USING (user_id)
    WHERE currency = 'GBP' AND amount IS NOT NULL AND booked IS NOT NULL
)
SELECT user_id, count(*) AS txns, arg_max(level, day)::DECIMAL(28, 2) AS balance, max(booked) AS last_booked_at,
       min(level)::DECIMAL(28, 2) AS lowest_close, first(day ORDER BY level, day) AS lowest_day
FROM closes
GROUP BY user_id
