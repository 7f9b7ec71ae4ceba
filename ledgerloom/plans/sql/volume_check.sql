SELECT user_id, sum(n)::BIGINT AS txns, sum(n) BETWEEN 60 AND 150 AS in_band, count(day) AS active_days,
       first(day ORDER BY n DESC, day) FILTER (day IS NOT NULL) AS busiest_day,
       coalesce(max(n) FILTER (day IS NOT NULL), 0) AS busiest_day_txns
FROM (SELECT user_id, day, count(*) AS n FROM (${_rows}) GROUP BY ALL)
GROUP BY user_id
