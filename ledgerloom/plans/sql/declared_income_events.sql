SELECT persona_no, position, user_id, e.date AS event_date, e.amount, e.type AS event_type, e.source
FROM (
    SELECT persona_no, user_id, unnest(income_streams.income_events_last_6_months) AS e,
           (generate_subscripts(income_streams.income_events_last_6_months, 1) - 1)::INT AS position
    FROM personas
)
WHERE e IS NOT NULL
