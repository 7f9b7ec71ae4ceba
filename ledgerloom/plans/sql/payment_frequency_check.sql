WITH worded AS (
    SELECT user_id, lower(income_streams.payment_frequency) AS wording,
           regexp_replace(wording, 'fortnight|bi-?weekly|(other|two|2) weeks?', ' ', 'g') AS rest
    FROM (${_current_personas})
    WHERE user_id IN (SELECT user_id FROM ledger)
),
stated AS (
    SELECT user_id, unnest(['fortnightly', 'weekly', 'monthly', 'irregular']) AS cadence,
           unnest([wording <> rest, contains(rest, 'week'), contains(rest, 'month'),
                   regexp_matches(rest, 'irregular|as work comes|ad hoc|occasional')]) AS is_stated
    FROM worded
),
observed AS (SELECT user_id, cadence, count(*) AS n FROM (${pay_cadence}) WHERE pay_days >= 3 GROUP BY ALL)
SELECT user_id, cadence, coalesce(is_stated, false) AS declared, coalesce(n, 0) AS payers
FROM stated LEFT JOIN observed USING (user_id, cadence)
WHERE is_stated OR n > 0
