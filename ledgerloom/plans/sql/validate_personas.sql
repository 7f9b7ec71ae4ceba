WITH documents AS (
    SELECT persona_no, user_id, unnest([to_json(p), to_json(income_streams), to_json(expense_behavior)]) AS document
    FROM personas p
),
listed_events AS (SELECT persona_no, user_id, unnest(income_streams.income_events_last_6_months) AS e FROM personas)
SELECT persona_no, 'missing:' || field AS rule, user_id
FROM (SELECT *, unnest(json_keys(document)) AS field FROM documents)
WHERE json_type(document, field) = 'NULL'
UNION
SELECT persona_no, 'income_band', user_id
FROM personas WHERE income_streams.average_monthly_income_in_gbp NOT BETWEEN 2500 AND 6000
UNION
SELECT persona_no, 'event_incomplete', user_id FROM listed_events
WHERE e.date IS NULL OR e.amount IS NULL OR e.type IS NULL OR e.source IS NULL
UNION
SELECT persona_no, 'event_type', user_id FROM listed_events WHERE e.type NOT IN ('BACS', 'FPS', 'CHQ', 'CASH')
UNION
SELECT persona_no, 'repeated_user_id', user_id FROM personas QUALIFY count(*) OVER (PARTITION BY user_id) > 1
