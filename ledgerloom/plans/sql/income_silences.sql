WITH paid AS (
    SELECT user_id, day, sum(amount)::DECIMAL(28, 2) AS income FROM (${_rows}) WHERE counts_as_income GROUP BY ALL
),
quiet AS (
    SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS run
    FROM (${_user_days}) ANTI JOIN paid USING (user_id, day)
),
runs AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days FROM quiet GROUP BY user_id, run
)
SELECT runs.*, income AS next_income
FROM runs LEFT JOIN paid ON paid.user_id = runs.user_id AND paid.day = last_day + 1
WHERE days >= 35
