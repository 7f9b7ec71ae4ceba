SELECT * EXCLUDE (reply_id, is_latest, item)
FROM (${_reply_transactions})
WHERE is_latest AND user_id IN (SELECT user_id FROM personas)
