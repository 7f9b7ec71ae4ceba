SELECT * FROM (
    SELECT payer, count(*) AS credits, (sum(count(*)) OVER ())::BIGINT AS total_credits
    FROM (${_payer_rows})
    WHERE amount > 0 AND payer IS NOT NULL
    GROUP BY payer
)
WHERE credits * 200 >= total_credits
