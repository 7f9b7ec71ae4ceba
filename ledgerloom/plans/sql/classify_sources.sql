WITH verdicts AS (
    SELECT txn_id, [
        CASE WHEN txn_id IN (SELECT txn_id FROM (${non_employer_salaries})) THEN 'fraud_like' END,
        CASE WHEN amount > 0 AND contains(text, 'REFUND') THEN 'refund' END,
        party_type,
        CASE WHEN starts_with(text, 'POS') OR list_contains(runs, 'POS') THEN 'pos'
             WHEN starts_with(text, 'DD') OR list_has_any(runs, ['DD', 'SO']) OR contains(text, 'OVERDRAFT') THEN 'dd'
             WHEN list_has_all(runs, ['CASH', 'DEP']) THEN 'cash_deposit'
             WHEN list_contains(runs, 'ATM') THEN 'atm'
             WHEN list_contains(runs, 'CHQ') THEN 'cheque' END,
        'p2p'
    ] AS by_rule
    FROM (SELECT *, regexp_extract_all(text, '[A-Z]+') AS runs FROM (${_matched_rows}))
)
SELECT txn_id, by_rule[rule] AS source_type,
       ['salary', 'refund', 'counterparty', 'channel', 'default'][rule] AS decided_by
FROM (SELECT *, list_position(list_transform(by_rule, lambda verdict: verdict IS NOT NULL), true) AS rule FROM verdicts)
