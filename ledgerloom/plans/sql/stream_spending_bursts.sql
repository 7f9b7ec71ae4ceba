WITH spaced AS (
    SELECT *, coalesce(booked > lag(booked) OVER (PARTITION BY user_id ORDER BY booked) + INTERVAL 30 MINUTE, true)
               AS opens
    FROM (${_rows})
    WHERE amount < 0 AND currency = 'GBP' AND source_type IN ('pos', 'atm') AND booked IS NOT NULL
)
SELECT user_id, min(booked) AS started_at, max(booked) AS ended_at, count(*) AS txns,
       sum(-amount)::DECIMAL(28, 2) AS spent,
       count(*) FILTER (risk_flag = 'gambling') AS gambling_txns
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY booked) AS burst FROM spaced)
GROUP BY user_id, burst
HAVING count(*) >= 3
