SELECT txn_id, user_id, week_start,
       row_number() OVER (PARTITION BY user_id, week_start ORDER BY booked, txn_id) AS week_rank,
       week_rank > 2 AS over_cap
FROM (${_rows})
WHERE source_type = 'tuition' AND amount > 0 AND booked IS NOT NULL
