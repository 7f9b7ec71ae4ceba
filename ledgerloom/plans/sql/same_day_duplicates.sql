SELECT user_id, day, amount, description_raw, count(*) AS copies, min(txn_id) AS first_txn_id,
       count(DISTINCT booked) = 1 AS same_instant
FROM (${_rows})
WHERE day IS NOT NULL AND amount IS NOT NULL AND description_raw IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
