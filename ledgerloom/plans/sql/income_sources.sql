WITH sources AS (
    SELECT user_id,
           CASE WHEN source_type IN ('platform', 'agency') THEN 'formal' WHEN source_type = 'govt' THEN 'government'
                ELSE 'informal' END AS source_group,
           coalesce(payer, '(unnamed)') AS payer, count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS total,
           min(day) AS first_day, max(day) AS last_day, last(amount ORDER BY booked, txn_id) AS last_amount
    FROM (${_payer_rows})
    WHERE counts_as_income
    GROUP BY ALL
)
SELECT user_id, source_group, payer, payments, total,
       total::DOUBLE / (sum(total) OVER (PARTITION BY user_id))::DOUBLE AS share,
       first_day, last_day, last_amount
FROM sources
