WITH calendar AS (SELECT user_id, day AS month FROM (${_user_days}) WHERE dayofmonth(day) = 1),
booked AS (SELECT *, CASE WHEN currency = 'GBP' THEN amount END AS pounds FROM (${_rows}))
SELECT user_id, month,
       coalesce(sum(pounds) FILTER (pounds > 0 AND is_income), 0)::DECIMAL(28, 2) AS income,
       coalesce(sum(pounds) FILTER (pounds > 0 AND is_income IS NOT TRUE), 0)::DECIMAL(28, 2) AS other_credits,
       coalesce(sum(-pounds) FILTER (pounds < 0 AND NOT suspicious), 0)::DECIMAL(28, 2) AS spending,
       coalesce(sum(-pounds) FILTER (pounds < 0 AND suspicious), 0)::DECIMAL(28, 2) AS flagged_outflow,
       count(amount) - count(pounds) AS foreign_rows
FROM calendar LEFT JOIN booked USING (user_id, month)
GROUP BY ALL
