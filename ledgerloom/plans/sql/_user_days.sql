-- Every user with every day of the period.
SELECT user_id, DATE '2025-01-01' + unnest(range(181))::INT AS day FROM (SELECT DISTINCT user_id FROM ledger)
