WITH RECURSIVE used AS (
    SELECT user_id, payer, amount, currency FROM (${_payer_rows})
    WHERE amount > 0 AND source_type IN ('p2p', 'fraud_like') AND suspicious AND payer IS NOT NULL
),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM used a JOIN used b USING (payer)),
reach AS (
    SELECT one AS user_id, other AS member FROM links
    UNION
    SELECT user_id, other FROM reach JOIN links ON one = member
),
members AS (SELECT user_id, min(member) AS ring_id FROM reach GROUP BY user_id),
rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT payer) AS ring_payers,
           coalesce(sum(amount) FILTER (currency = 'GBP'), 0)::DECIMAL(28, 2) AS ring_inflow
    FROM used JOIN members USING (user_id)
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
