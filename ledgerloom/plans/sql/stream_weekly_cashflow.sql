SELECT user_id, week_start, count(*) FILTER (NOT late) AS txns,
       coalesce(sum(amount) FILTER (NOT late AND amount > 0), 0)::DECIMAL(28, 2) AS money_in,
       coalesce(sum(-amount) FILTER (NOT late AND amount < 0), 0)::DECIMAL(28, 2) AS money_out,
       count(*) FILTER (late) AS late_txns
FROM (SELECT *, make_timestamp(epoch_us(received_at)) >= week_start + 10 AS late FROM (${_rows}))
WHERE currency = 'GBP' AND amount IS NOT NULL AND booked IS NOT NULL
GROUP BY ALL
