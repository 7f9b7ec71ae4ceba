WITH calls AS (
    SELECT user_id, reply_id, objects, status = 'ok' AS usable,
           completed_at < TIMESTAMPTZ '2025-07-23 12:00:00+00' AS was_stored,
           row_number() OVER (PARTITION BY user_id ORDER BY completed_at, reply_id) AS turn
    FROM (${_replies})
    WHERE stage = 'transactions'
),
turns AS (
    SELECT user_id, count(turn) AS calls, count(turn) FILTER (was_stored) AS stored_calls,
           max(turn) FILTER (usable AND was_stored) AS kept, min(turn) FILTER (usable AND NOT was_stored) AS recovered
    FROM (SELECT DISTINCT user_id FROM personas)
    LEFT JOIN calls USING (user_id)
    GROUP BY user_id
)
SELECT t.user_id,
       CASE WHEN kept IS NOT NULL THEN 'kept' WHEN recovered IS NOT NULL THEN 'recovered'
            WHEN t.calls > 0 THEN 'failed' ELSE 'pending' END AS state,
       reply_id, coalesce(objects, 0) AS ledger_rows,
       CASE WHEN kept IS NOT NULL THEN 0 ELSE coalesce(recovered, t.calls) - stored_calls END AS new_calls
FROM turns t
LEFT JOIN calls c ON c.user_id = t.user_id AND c.turn = coalesce(kept, recovered)
