WITH windows AS (
    SELECT user_id, month, income,
           (sum(income) OVER three)::DOUBLE / count(*) OVER three AS recent,
           (sum(income) OVER six)::DOUBLE / count(*) OVER six AS usual,
           min(income) OVER six > 0 AS income_regular,
           round(stddev_samp(income) OVER six / nullif(avg(income) OVER six, 0), 12) AS variation
    FROM (${monthly_cashflow})
    WINDOW three AS (PARTITION BY user_id ORDER BY month ROWS 2 PRECEDING),
           six AS (PARTITION BY user_id ORDER BY month ROWS 5 PRECEDING)
)
SELECT user_id, month, income, recent AS income_true_last_3mo, least(recent, usual) AS income_lender_assess_6mo,
       income_regular,
       CASE WHEN variation < 0.15 THEN 'high' WHEN variation < 0.35 THEN 'medium' WHEN variation >= 0.35
           THEN 'low' END AS income_stability
FROM windows
