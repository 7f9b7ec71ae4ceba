WITH daily AS (
    SELECT user_id, day, sum(amount) AS net,
           sum(-amount) FILTER (amount < 0 AND risk_flag IN ('overdraft_fee', 'bounced_dd')) AS fees
    FROM (${_rows})
    WHERE currency = 'GBP' AND day IS NOT NULL
    GROUP BY ALL
),
closes AS (
    SELECT user_id, day, fees,
           coalesce(balance, 0) + coalesce(sum(net) OVER (PARTITION BY user_id ORDER BY day), 0) AS level
    FROM (${_user_days}) FULL JOIN daily USING (user_id, day) LEFT JOIN opening_balances USING (user_id)
),
overdrawn AS (
    SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS run
    FROM closes
    WHERE level < 0 AND day BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
)
SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       min(level)::DECIMAL(28, 2) AS lowest_close, coalesce(sum(fees), 0)::DECIMAL(28, 2) AS fees
FROM overdrawn
GROUP BY user_id, run
