WITH earnings AS (
    SELECT user_id, len(employer_words)::INT AS employers, amount,
           list_filter(employer_words, lambda word: contains(text, word)) AS named
    FROM (${_current_personas}) LEFT JOIN (SELECT * FROM (${_rows}) WHERE counts_as_income) USING (user_id)
    WHERE user_id IN (SELECT user_id FROM ledger)
)
SELECT user_id, employers, len(list_distinct(flatten(list(named))))::INT AS employers_seen,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS income,
       coalesce(sum(amount) FILTER (len(named) > 0), 0)::DECIMAL(28, 2) AS verified_income,
       verified_income::DOUBLE / nullif(income, 0)::DOUBLE AS verified_share
FROM earnings
GROUP BY user_id, employers
