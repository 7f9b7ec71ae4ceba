SELECT user_id, 'no_ledger' AS problem, count(*) AS persona_rows, 0::BIGINT AS ledger_rows
FROM personas ANTI JOIN ledger USING (user_id)
GROUP BY user_id
UNION ALL
SELECT user_id, 'no_persona', 0, count(*) FROM ledger ANTI JOIN personas USING (user_id) GROUP BY user_id
