SELECT run_id, batch_start // batch_size AS batch_id, batch_start,
       least(batch_size, num_users - batch_start)::INT AS batch_n,
       'user' AS role, printf('Invent %d distinct people as a JSON array. Batch %d.', batch_n, batch_id) AS prompt
FROM (
    SELECT *, unnest(range(0, num_users, batch_size)) AS batch_start
    FROM run_settings WHERE num_users > 0 AND batch_size > 0
)
