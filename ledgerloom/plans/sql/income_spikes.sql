SELECT user_id, spike_rank, txn_id, amount, median_pence / 100 AS median_credit,
       amount::DOUBLE / median_credit AS multiple
FROM (
    SELECT *, median(pence::DOUBLE) OVER (PARTITION BY user_id) AS median_pence,
           (row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, txn_id))::INT AS spike_rank
    FROM (SELECT *, (amount::DECIMAL(28, 2) * 100)::BIGINT AS pence FROM ledger WHERE amount > 0 AND currency = 'GBP')
)
WHERE spike_rank <= 3 AND pence >= 3 * median_pence
