WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id, payer ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT user_id, payer, day FROM (${_payer_rows})
        WHERE amount > 0 AND is_income AND day IS NOT NULL AND payer IS NOT NULL
    )
)
SELECT user_id, payer, count(*) AS pay_days, median(gap::DOUBLE) AS median_gap,
       CASE WHEN pay_days < 3 THEN 'irregular' WHEN median_gap BETWEEN 6 AND 8 THEN 'weekly'
            WHEN median_gap BETWEEN 13 AND 15 THEN 'fortnightly' WHEN median_gap BETWEEN 27 AND 33 THEN 'monthly'
            ELSE 'irregular' END AS cadence
FROM gaps
GROUP BY user_id, payer
