SELECT user_id, payer, count(*) AS paid_months, sum(n)::BIGINT AS payments, sum(paid)::DECIMAL(28, 2) AS total,
       sum(flags)::BIGINT AS flagged
FROM (
    SELECT user_id, payer, month, count(*) AS n, sum(amount) AS paid, count(risk_flag) AS flags
    FROM (${_payer_rows})
    WHERE amount > 0 AND currency = 'GBP' AND month IS NOT NULL AND payer IS NOT NULL
        AND source_type IN ('p2p', 'fraud_like')
    GROUP BY ALL
)
GROUP BY user_id, payer
HAVING count(*) >= 3 AND max(paid) <= 1.25 * min(paid)
