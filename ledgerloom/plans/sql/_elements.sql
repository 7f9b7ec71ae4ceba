-- Every element of every usable reply.
SELECT *, coalesce(json_type(item) = 'OBJECT', false) AS is_object
FROM (
    SELECT stage, reply_id, user_id, batch_start, batch_n, is_latest,
           (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS item
    FROM (${_replies})
)
