-- Each step carries the users reached so far, and stops once a step adds no one.
WITH RECURSIVE contacts AS (
    SELECT * FROM (SELECT DISTINCT user_id, payer FROM (${_payer_rows}) WHERE source_type = 'p2p' AND payer IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY payer) <= 10
),
links AS (
    SELECT a.user_id AS one, b.user_id AS other FROM contacts a JOIN contacts b USING (payer)
    UNION
    SELECT user_id, user_id FROM ledger
),
steps AS (
    SELECT DISTINCT 0 AS step, user_id, 0 AS distance, user_id AS origin
    FROM ledger WHERE amount > 0 AND source_type = 'fraud_like'
    UNION ALL
    SELECT step + 1, other, min(distance + (one <> other)::INT),
           first(origin ORDER BY distance + (one <> other)::INT, origin)
    FROM (SELECT * FROM steps QUALIFY max(distance) OVER () = step) JOIN links ON one = user_id
    GROUP BY step, other
)
SELECT user_id, min(distance) AS distance, min(origin) AS nearest_origin
FROM (SELECT DISTINCT user_id FROM ledger) LEFT JOIN steps USING (user_id)
GROUP BY user_id
