SELECT stage, make_timestamp((epoch_us(completed_at) // 900000000 - back) * 900000000) AS window_start,
       count(*) AS replies, count(error) AS call_errors, count(*) FILTER (status <> 'ok') AS unusable,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM (${_replies}))
GROUP BY ALL
