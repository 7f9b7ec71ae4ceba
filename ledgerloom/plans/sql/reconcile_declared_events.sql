SELECT e.user_id, position,
       CASE WHEN event_date IS NULL OR e.amount IS NULL THEN 'incomplete'
            WHEN e.user_id NOT IN (SELECT user_id FROM ledger) THEN 'no_ledger'
            WHEN txn_id IS NOT NULL THEN 'found' ELSE 'not_found' END AS status,
       txn_id, (day - event_date)::INT AS day_offset
FROM (${declared_income_events}) e
LEFT JOIN (SELECT * FROM (${_rows}) WHERE currency = 'GBP') l
  ON l.user_id = e.user_id AND l.amount = e.amount AND day BETWEEN event_date - 3 AND event_date + 3
WHERE persona_no IN (SELECT max(persona_no) FROM personas GROUP BY user_id)
QUALIFY row_number() OVER (PARTITION BY e.user_id, position ORDER BY abs(day - event_date), txn_id) = 1
