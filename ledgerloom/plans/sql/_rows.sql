-- Ledger rows with their UTC calendar, their upper-cased text and the conditions that many reports share.
SELECT *,
       coalesce(amount > 0 AND is_income AND currency = 'GBP' AND in_period, false) AS counts_as_income,
       coalesce(amount < 0 AND NOT suspicious AND currency = 'GBP' AND in_period, false) AS counts_as_spending
FROM (
    SELECT *,
           make_timestamp(epoch_us("timestamp")) AS booked,
           booked::DATE AS day,
           date_trunc('week', booked)::DATE AS week_start,
           date_trunc('month', booked)::DATE AS month,
           booked::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AS in_period,
           upper(description_raw) AS text,
           coalesce(risk_flag IN ('synthetic_loop', 'unexplained inflow', 'fraud_like'), false) AS suspicious
    FROM ledger
)
