WITH used AS (
    SELECT make_timestamp(epoch_us(completed_at))::DATE AS day, r.stage, coalesce(q.model, '(unknown)') AS model,
           count(*) AS calls, count(*) FILTER (status <> 'ok') AS unusable,
           coalesce(sum(r.prompt_tokens), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(r.completion_tokens), 0)::BIGINT AS completion_tokens,
           coalesce(sum(r.completion_tokens) FILTER (status <> 'ok'), 0)::BIGINT AS wasted
    FROM (${_replies}) r LEFT JOIN model_requests q USING (request_id)
    GROUP BY ALL
)
SELECT used.* EXCLUDE (wasted),
       completion_tokens / 1000 * usd_per_1k::DOUBLE AS cost_usd, wasted / 1000 * usd_per_1k::DOUBLE AS wasted_usd
FROM used LEFT JOIN model_prices USING (model)
